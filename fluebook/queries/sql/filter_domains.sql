-- The choices of each report filter, in the order in which they are offered.
WITH totals AS ${registered_totals}
SELECT 'year' AS domain_name, (row_number() OVER (ORDER BY year))::INTEGER AS position,
       year::VARCHAR AS choice
FROM totals GROUP BY year
UNION ALL
SELECT 'top_emitter_year', (row_number() OVER (ORDER BY year DESC))::INTEGER, year::VARCHAR
FROM totals GROUP BY year
UNION ALL
SELECT 'country', (row_number() OVER (ORDER BY country_code))::INTEGER, country_code
FROM totals GROUP BY country_code
UNION ALL
SELECT 'sector', (row_number() OVER (ORDER BY sector))::INTEGER, sector FROM totals GROUP BY sector
UNION ALL SELECT 'year_min', 1, coalesce(min(year), 2013)::VARCHAR FROM totals
UNION ALL SELECT 'year_max', 1, coalesce(max(year), 2023)::VARCHAR FROM totals
