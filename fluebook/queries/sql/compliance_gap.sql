-- The compliance mart.
SELECT country_code, year, sum(allocated) AS allocated_tonnes,
       sum(surrendered) AS surrendered_tonnes, sum(verified) AS verified_tonnes,
       sum(allocated - verified) AS compliance_gap_tonnes
FROM ${allowance_accounts}
GROUP BY ALL
