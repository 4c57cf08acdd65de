-- The country mart's rows of the newest year from 2013 to 2021.
SELECT * FROM ${country_emissions} WHERE year BETWEEN 2013 AND 2021 QUALIFY year = max(year) OVER ()
