-- Every failed validation check of the installation feed.
SELECT * EXCLUDE (feed) FROM ${feed_failures} WHERE feed = 'installations'
