-- The country mart, built afresh over the changed emissions.
WITH changed AS ${changed_emissions}
SELECT * FROM (WITH emissions AS (FROM changed) SELECT * FROM ${country_emissions})
