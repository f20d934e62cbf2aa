-- Per year, percentage of discharges and of surgical discharges whose diagnosis the tracers cover.
-- uses: codes
WITH d AS (
  SELECT discharge_year AS year, had_surgery,
         upper(trim(dx)) IN (SELECT upper(code) FROM code_set) AS covered
  FROM discharges WHERE dx IS NOT NULL
), y AS (SELECT DISTINCT discharge_year AS year FROM discharges)
SELECT y.year,
       CASE WHEN count(*) FILTER (WHERE covered) > 0
            THEN round_even(100.0 * count(*) FILTER (WHERE covered) / count(d.year), 2) END AS pct_all,
       CASE WHEN count(*) FILTER (WHERE covered AND had_surgery = 1) > 0
            THEN round_even(100.0 * count(*) FILTER (WHERE covered AND had_surgery = 1)
                            / count(*) FILTER (WHERE had_surgery = 1), 2) END AS pct_surgical
FROM y LEFT JOIN d USING (year) GROUP BY y.year
