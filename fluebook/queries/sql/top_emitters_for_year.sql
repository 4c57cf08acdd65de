-- The 20 largest emitters of the newest year.
SELECT * FROM ${ranked_emitters} WHERE rank_in_year <= 20 QUALIFY year = max(year) OVER ()
