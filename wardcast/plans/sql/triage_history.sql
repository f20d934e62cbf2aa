-- Visits per year and triage category, plus a yearly total.
WITH c AS (
  SELECT visit_year AS year,
         CASE WHEN trim(triage) IN ('C1', 'C2', 'C3', 'C4', 'C5') THEN trim(triage) ELSE 'SIN CATEGORIZACION' END AS category
  FROM emergency_visits
)
SELECT year, category, CAST(count(*) AS BIGINT) AS visits FROM c GROUP BY year, category
UNION ALL
SELECT year, 'Total', CAST(count(*) AS BIGINT) FROM c GROUP BY year
