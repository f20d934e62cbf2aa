-- Visits per patient described per specialty over the whole history.
-- uses: outpatient
SELECT specialty, CAST(n_patients AS BIGINT) AS n_patients, mean, std, CAST(min AS BIGINT) AS min, p25, p50, p75,
       CAST(max AS BIGINT) AS max, CAST(total_visits AS BIGINT) AS total_visits, first_year, last_year
FROM visit_distribution
