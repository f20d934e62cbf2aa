-- Cases that never reach a bed, per tracer and year, with a yearly total.
-- uses: cases
WITH d AS (
  SELECT tracer_code, year,
         coalesce(sum(cases) FILTER (WHERE pathway = 'area_de_influencia'), 0)
         - coalesce(sum(cases) FILTER (WHERE pathway = 'hospitalizados'), 0) AS cases
  FROM pathway_cases WHERE pathway IN ('area_de_influencia', 'hospitalizados') GROUP BY ALL
), kept AS (
  SELECT * FROM d WHERE tracer_code IN (SELECT tracer_code FROM d WHERE year = 2025 AND cases > 0)
)
SELECT tracer_code, year, cases FROM kept
UNION ALL
SELECT 'Total', year, sum(cases) FROM kept GROUP BY year
