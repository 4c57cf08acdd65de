-- The top-emitter mart.
SELECT * FROM ${ranked_emitters} WHERE rank_in_year <= 100
