-- Each year's top 100 with their rank in the calendar year before.
WITH ranked AS ${ranked_emitters}
SELECT r.installation_id, r.year, r.total_emissions_tonnes, r.rank_in_year,
       p.rank_in_year AS previous_rank,
       p.rank_in_year IS NULL OR p.rank_in_year > 100 AS is_entrant,
       sum(r.total_emissions_tonnes) OVER (PARTITION BY r.year ORDER BY r.rank_in_year) * 100
           / nullif(sum(r.total_emissions_tonnes) OVER (PARTITION BY r.year), 0)
           AS cumulative_share_pct
FROM ranked AS r
LEFT JOIN ranked AS p ON p.installation_id = r.installation_id AND p.year = r.year - 1
QUALIFY r.rank_in_year <= 100
