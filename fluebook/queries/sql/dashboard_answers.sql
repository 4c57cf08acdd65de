-- The rows of all dashboard pages for 2015 to 2022, three countries and two sectors.
WITH countries AS (FROM ${country_totals} WHERE year BETWEEN 2015 AND 2022),
     newest AS (FROM countries QUALIFY year = max(year) OVER ()),
     answers(query_name, label, year, amount) AS (
    SELECT 'overview_kpis', NULL::VARCHAR, year, sum(tonnes) / 1e6 FROM newest GROUP BY year
    UNION ALL SELECT 'latest_year_by_country', country_code, year, tonnes FROM newest
    UNION ALL
    SELECT 'sector_deep_dive', sector, year, sum(tonnes) FROM ${registered_totals}
    WHERE year BETWEEN 2015 AND 2022 AND country_code IN ('DE', 'FR', 'IE')
      AND sector IN ('Air Transport', 'Electricity & Steam')
    GROUP BY sector, year
    UNION ALL
    SELECT 'compliance_slice', country_code, year, compliance_gap_tonnes FROM ${compliance_gap}
    WHERE year BETWEEN 2015 AND 2022 AND country_code IN ('DE', 'FR', 'IE')
    UNION ALL
    SELECT 'country_timeline', series, year, tonnes FROM ${country_timeline}
    WHERE country_code = 'ES'
)
SELECT query_name,
       (row_number() OVER (PARTITION BY query_name ORDER BY label, year))::INTEGER AS position,
       label, year, amount
FROM answers
UNION ALL
SELECT 'top_emitters_for_year', rank_in_year::INTEGER, installation_id, year, total_emissions_tonnes
FROM ${ranked_emitters}
WHERE year = 2013 AND rank_in_year <= 20
