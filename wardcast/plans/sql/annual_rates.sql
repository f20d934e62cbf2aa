-- Yearly rate per tracer, or a fixed count for supply-capped tracers.
WITH t AS (
  SELECT trim(split_part(tracer, ' - ', 1)) AS tracer_code,
         CASE WHEN statistic = 'Acotado por oferta' THEN 'supply_capped' ELSE 'rate' END AS kind,
         TRY_CAST(trim(cases_per_100k) AS DOUBLE) AS value, statistic
  FROM tracers
)
SELECT tracer_code, kind, value,
       CASE WHEN kind = 'supply_capped' THEN NULL
            WHEN statistic = 'Prevalencia' THEN value / 100000 / 5 ELSE value / 100000 END AS rate,
       CASE WHEN kind = 'supply_capped' THEN value END AS fixed_cases
FROM t
