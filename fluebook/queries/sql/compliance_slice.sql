-- The compliance mart for 2013 to 2023, with its largest allowance total.
SELECT *, max(greatest(allocated_tonnes, surrendered_tonnes)) OVER () AS parity_max_tonnes
FROM ${compliance_gap}
WHERE year BETWEEN 2013 AND 2023
