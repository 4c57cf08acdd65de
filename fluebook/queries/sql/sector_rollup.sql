-- The allowance accounts summed per sector and year.
SELECT sector, year, sum(allocated) AS allocated_tonnes, sum(surrendered) AS surrendered_tonnes,
       sum(verified) AS verified_tonnes
FROM ${allowance_accounts}
GROUP BY ALL
