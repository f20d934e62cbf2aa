-- Each category's share of its year's visits.
WITH c AS (
  SELECT visit_year AS year,
         CASE WHEN trim(triage) IN ('C1', 'C2', 'C3', 'C4', 'C5') THEN trim(triage) ELSE 'SIN CATEGORIZACION' END AS category
  FROM emergency_visits
)
SELECT year, category, count(*) / CAST(sum(count(*)) OVER (PARTITION BY year) AS DOUBLE) AS share
FROM c GROUP BY year, category
