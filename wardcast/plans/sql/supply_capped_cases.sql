-- Supply-capped tracers: the stated figure in every year 2017-2040.
SELECT trim(split_part(tracer, ' - ', 1)) AS tracer_code, 'Acotado por oferta' AS stratum,
       CAST(y.year AS INTEGER) AS year, TRY_CAST(trim(cases_per_100k) AS DOUBLE) AS cases
FROM tracers, (SELECT unnest(range(2017, 2041)) AS year) y
WHERE statistic = 'Acotado por oferta' AND TRY_CAST(trim(cases_per_100k) AS DOUBLE) IS NOT NULL
