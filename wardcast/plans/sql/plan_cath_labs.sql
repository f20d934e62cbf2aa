-- Cath-lab rooms per tracer and planning year, with a yearly total.
-- uses: cases, calendar
WITH t AS (
  SELECT c.tracer_code, c.year, c.cases, c.cases * r.cathlab_hours AS hours,
         c.cases * r.cathlab_hours / w.theatre_hours AS rooms
  FROM pathway_cases c JOIN rates r USING (tracer_code) LEFT JOIN working_hours w ON w.year = c.year
  WHERE c.pathway = 'hmd' AND r.cathlab_share > 0 AND c.year IN (2025, 2030, 2040)
)
SELECT * FROM t UNION ALL SELECT 'Total', year, NULL, NULL, sum(rooms) FROM t GROUP BY year
