-- Each country's annual change by installations that entered, left or stayed.
SELECT country_code, year, previous_year,
       count(*) FILTER (earlier IS NULL) AS entered_count,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS entered_tonnes,
       count(*) FILTER (later IS NULL) AS left_count,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) AS left_tonnes,
       coalesce(sum(later - earlier), 0) AS continuing_change_tonnes,
       max(country_change) AS change_tonnes
FROM ${installation_steps}
GROUP BY ALL
