-- For each row of each series, the least-squares line through the rows up to it.
WITH series AS ${annual_series}, lines AS (
    SELECT level, labels, o.year AS origin, o.tonnes AS origin_tonnes, count(*) AS year_count,
           if(count(*) = 1, 0, regr_slope(p.tonnes, p.year)) AS slope,
           avg(p.tonnes) - slope * avg(p.year) AS intercept
    FROM series AS o JOIN series AS p USING (level, labels)
    WHERE p.year <= o.year
    GROUP BY level, labels, o.year, o.tonnes
)
SELECT level, labels, origin, origin_tonnes, year_count, slope, intercept,
       sqrt(sum(pow(tonnes - intercept - slope * year, 2)) / greatest(year_count - 2, 1)) AS stderr,
       origin = max(origin) OVER (PARTITION BY level, labels) AS is_last
FROM lines JOIN series USING (level, labels)
WHERE year <= origin
GROUP BY level, labels, origin, origin_tonnes, year_count, slope, intercept
