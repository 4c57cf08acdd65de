-- The installations with more than one in 200 of the emission feed's rows.
SELECT installation_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM emission_feed
WHERE installation_id NOT IN ${missing_tokens}
GROUP BY installation_id
QUALIFY row_estimate * 200 > total_rows
