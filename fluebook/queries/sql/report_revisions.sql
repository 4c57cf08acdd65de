-- The reports that were sent more than once.
WITH copies AS (
    SELECT *,
           reporting_date < max(reporting_date) OVER by_line AS late,
           first(verified_tonnes) OVER by_line AS first_tonnes,
           first(verified_tonnes) OVER by_precedence AS final_tonnes
    FROM ${typed_feed_rows}
    WHERE feed = 'emissions' AND failed_columns = 0
    WINDOW by_line AS (PARTITION BY installation_id, year, activity_type ORDER BY line_no),
           by_precedence AS (PARTITION BY installation_id, year, activity_type
                             ORDER BY reporting_date DESC NULLS FIRST, line_no DESC)
)
SELECT installation_id, year, activity_type, count(*) AS report_count,
       count(DISTINCT verified_tonnes) AS distinct_amounts, count(*) FILTER (late) AS late_count,
       first_tonnes, final_tonnes, final_tonnes - first_tonnes AS revision_tonnes
FROM copies
GROUP BY installation_id, year, activity_type, first_tonnes, final_tonnes
HAVING count(*) > 1
