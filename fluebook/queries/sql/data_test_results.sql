-- The 36 data tests, each applied to the distinct values of its column and their counts.
WITH tests AS (
    SELECT test_name, relation, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES ('not_null', 'installations', 'installation_id country_code sector'),
                 ('not_null', 'stg_installations', 'installation_id country_code sector'),
                 ('not_null', 'emissions', 'installation_id year verified_tonnes'),
                 ('not_null', 'stg_emissions', 'emission_id installation_id year verified_tonnes'),
                 ('not_null', 'allowances', 'installation_id year'),
                 ('not_null', 'stg_allowances', 'allowance_id installation_id year'),
                 ('not_null', 'country_codes', 'country_code'),
                 ('not_null', 'mart_country_emissions', 'country_code year'),
                 ('not_null', 'mart_sector_trends', 'sector year'),
                 ('not_null', 'mart_top_emitters', 'installation_id rank_in_year'),
                 ('not_null', 'mart_compliance_gap', 'country_code'),
                 ('unique', 'installations', 'installation_id'),
                 ('unique', 'stg_installations', 'installation_id'),
                 ('unique', 'country_codes', 'country_code'),
                 ('unique', 'stg_emissions', 'emission_id'),
                 ('unique', 'stg_allowances', 'allowance_id'),
                 ('accepted_values', 'stg_installations', 'country_code'),
                 ('between', 'stg_emissions', 'verified_tonnes'),
                 ('non_negative', 'stg_emissions', 'verified_tonnes'),
                 ('year_range', 'stg_emissions', 'year'),
                 ('no_orphans', 'stg_emissions', 'installation_id')
         ) AS listed(test_name, relation, names)
), contents(relation, content) AS (
    SELECT 'installations', to_json(t) FROM installations AS t
    UNION ALL SELECT 'emissions', to_json(t) FROM emissions AS t
    UNION ALL SELECT 'allowances', to_json(t) FROM allowances AS t
    UNION ALL SELECT 'country_codes', to_json(t) FROM country_codes AS t
    UNION ALL SELECT 'stg_installations', to_json(t) FROM ${stg_installations} AS t
    UNION ALL SELECT 'stg_emissions', to_json(t) FROM ${stg_emissions} AS t
    UNION ALL SELECT 'stg_allowances', to_json(t) FROM ${stg_allowances} AS t
    UNION ALL SELECT 'mart_country_emissions', to_json(t) FROM ${country_emissions} AS t
    UNION ALL SELECT 'mart_sector_trends', to_json(t) FROM ${sector_trends} AS t
    UNION ALL SELECT 'mart_top_emitters', to_json(t) FROM ${top_emitters} AS t
    UNION ALL SELECT 'mart_compliance_gap', to_json(t) FROM ${compliance_gap} AS t
), tested_values AS (
    SELECT relation, column_name, test_name, json_extract_string(content, column_name) AS value,
           count(content) AS copies
    FROM tests LEFT JOIN contents USING (relation)
    GROUP BY ALL
)
SELECT relation, column_name, test_name,
       sum(CASE test_name
           WHEN 'not_null' THEN if(value IS NULL, copies, 0)
           WHEN 'unique' THEN if(value IS NOT NULL AND copies > 1, 1, 0)
           WHEN 'accepted_values' THEN if(value NOT IN ${accepted_countries}, 1, 0)
           WHEN 'between' THEN if(try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 1e8, copies, 0)
           WHEN 'non_negative' THEN if(try_cast(value AS DOUBLE) < 0, copies, 0)
           WHEN 'year_range' THEN if(try_cast(value AS DOUBLE) NOT BETWEEN 2005 AND 2026, copies, 0)
           WHEN 'no_orphans' THEN
               if(value NOT IN (SELECT installation_id FROM installations), copies, 0)
       END)::BIGINT AS failures,
       failures = 0 AS passed
FROM tested_values
GROUP BY relation, column_name, test_name
