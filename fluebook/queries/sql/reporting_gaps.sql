-- The years between two consecutive reports of an installation.
WITH totals AS ${installation_totals}
SELECT b.installation_id, b.year + 1 AS first_missing_year, a.year - 1 AS last_missing_year,
       a.year - b.year - 1 AS missing_years, b.tonnes AS tonnes_before, a.tonnes AS tonnes_after,
       (SELECT coalesce(sum(allocated_tonnes), 0) FROM allowances AS g
        WHERE g.installation_id = b.installation_id AND g.year > b.year AND g.year < a.year
       ) AS allocated_in_gap
FROM totals AS a
ASOF JOIN totals AS b ON a.installation_id = b.installation_id AND a.year > b.year
WHERE a.year > b.year + 1
