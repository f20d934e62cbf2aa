-- 75th percentile of theatre hours per tracer group over all years.
-- uses: theatres
SELECT group_code, CAST(n AS BIGINT) AS n, p75_hours FROM duration_percentile
