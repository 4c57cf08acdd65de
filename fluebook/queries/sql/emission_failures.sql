-- Every failed validation check of the emission feed.
SELECT * EXCLUDE (feed) FROM ${feed_failures} WHERE feed = 'emissions'
