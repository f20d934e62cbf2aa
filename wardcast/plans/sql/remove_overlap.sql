-- Overlap-corrected pathway cases when a diagnosis is listed under several pathways.
-- uses: outpatient
WITH r AS (
  SELECT DISTINCT i.specialty, i.patient_group, i.pathway, i.dx, c.year, c.cases
  FROM portfolio_items i JOIN pathway_cases c ON c.pathway = i.pathway AND c.tracer_code = i.dx
), o AS (
  SELECT r.*, max(CASE WHEN year = 2040 THEN cases END) OVER (PARTITION BY specialty, patient_group, dx, pathway) AS k
  FROM r
), w AS (
  SELECT o.*,
         row_number() OVER (PARTITION BY specialty, patient_group, dx, year ORDER BY k DESC NULLS LAST, pathway) AS rn,
         count(*) OVER (PARTITION BY specialty, patient_group, dx, year) AS n,
         last_value(cases) OVER (PARTITION BY specialty, patient_group, dx, year ORDER BY k DESC NULLS LAST, pathway
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_cases
  FROM o
)
SELECT specialty, patient_group, pathway, dx, year,
       CASE WHEN n >= 2 AND rn = 1 THEN cases - last_cases ELSE cases END AS cases
FROM w
