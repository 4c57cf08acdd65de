-- Every failed validation check of the allowance feed.
SELECT * EXCLUDE (feed) FROM ${feed_failures} WHERE feed = 'allowances'
