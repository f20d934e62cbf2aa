-- Emergency stage: triage history, peak year of visits per insured child in
-- the planning district, projected demand by child cohort and triage split.
-- uses: population
triage_rows AS (
  SELECT visit_year AS year,
         CASE WHEN trim(triage) IN ('C1', 'C2', 'C3', 'C4', 'C5') THEN trim(triage) ELSE 'SIN CATEGORIZACION' END AS category
  FROM emergency_visits
),
triage_shares AS (
  SELECT year, category, count(*) / CAST(sum(count(*)) OVER (PARTITION BY year) AS DOUBLE) AS share
  FROM triage_rows GROUP BY year, category
),
peak_year AS (
  SELECT v.year, v.visits, i.persons AS insured, v.visits / CAST(i.persons AS DOUBLE) AS rate
  FROM (SELECT visit_year AS year, count(*) AS visits FROM emergency_visits GROUP BY 1) v
  JOIN insured_by_cohort i ON i.year = v.year AND i.cohort = 'entre_0_y_18' AND i.stratum = 'Distrito Norte'
  WHERE i.persons <> 0 AND v.year <> 2023
  ORDER BY rate DESC, v.year ASC LIMIT 1
),
emergency_demand AS (
  SELECT k.cohort, y.year, p.insured_persons AS population,
         CASE WHEN k.cohort = 'entre_15_y_18' THEN 1.0 ELSE (SELECT rate FROM peak_year) END AS user_share,
         k.visits_each
  FROM (VALUES ('recien_nacidos_vivos', 1.0), ('entre_1_y_14', 1.0), ('entre_15_y_18', 1.3)) k(cohort, visits_each)
  CROSS JOIN (VALUES (2025), (2030), (2040)) y(year)
  LEFT JOIN project_insured p ON p.cohort = k.cohort AND p.stratum = 'Distrito Norte' AND p.year = y.year
),
peak_shares AS (
  SELECT category, share FROM triage_shares WHERE year = (SELECT year FROM peak_year)
)
