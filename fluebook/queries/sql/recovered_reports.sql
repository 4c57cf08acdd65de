-- The standing reports among quarantined rows that are loadable.
SELECT installation_id, year, activity_type, r.verified_tonnes, r.reporting_date,
       line_no AS reject_id, e.verified_tonnes IS NOT NULL AS already_stored
FROM ${standing_feed_rows} AS r
LEFT JOIN emissions AS e USING (installation_id, year, activity_type)
WHERE feed = 'replay'
