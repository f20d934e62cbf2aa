-- How often 'complicaci' occurs in operation texts, by year and specialty, specialty, overall.
WITH s AS (
  SELECT surgery_year, specialty,
         coalesce(regexp_matches(operation_name, 'complicaci'), false) OR coalesce(regexp_matches(dx2_text, 'complicaci'), false) AS m
  FROM surgeries
)
SELECT 'year_specialty' AS level, surgery_year AS year, specialty, CAST(count(*) FILTER (WHERE m) AS BIGINT) AS matches,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) FILTER (WHERE m) > 0 THEN count(*) FILTER (WHERE m) / CAST(count(*) AS DOUBLE) END AS ratio
FROM s GROUP BY surgery_year, specialty
UNION ALL
SELECT 'specialty', NULL, specialty, count(*) FILTER (WHERE m), count(*), count(*) FILTER (WHERE m) / CAST(count(*) AS DOUBLE)
FROM s GROUP BY specialty
UNION ALL
SELECT 'overall', NULL, NULL, count(*) FILTER (WHERE m), count(*), count(*) FILTER (WHERE m) / CAST(count(*) AS DOUBLE) FROM s
