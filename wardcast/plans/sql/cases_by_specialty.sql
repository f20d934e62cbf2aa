-- Surgical cases by surgical specialty and planning year, then a grand total per year.
-- uses: cases
WITH t AS (
  SELECT trim(r.surgical_specialty) AS specialty, c.year, sum(c.cases) AS cases
  FROM pathway_cases c JOIN rates r USING (tracer_code)
  WHERE c.pathway = 'quirurgicos' AND c.year IN (2025, 2030, 2040) GROUP BY ALL
)
SELECT * FROM t UNION ALL SELECT 'Total', year, sum(cases) FROM t GROUP BY year
