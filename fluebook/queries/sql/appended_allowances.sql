-- The stored allowances, and the delivered ones whose key is new.
SELECT * FROM allowances
UNION ALL BY NAME
SELECT * FROM ${loaded_allowances} AS l ANTI JOIN allowances USING (installation_id, year)
