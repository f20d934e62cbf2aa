-- Operations per patient described by year and tracer group.
-- uses: theatres
SELECT year, group_code, CAST(n_patients AS BIGINT) AS n_patients, mean, std, CAST(min AS BIGINT) AS min,
       p25, p50, p75, CAST(max AS BIGINT) AS max
FROM operations_per_patient
