-- Attended non-medical visits per patient described per profession.
WITH v AS (
  SELECT visit_id, patient_id, visit_year AS year, trim(professional) AS specialty FROM visits
  WHERE kind = 'nonmedical' AND (contains(coverage, 'CONSULTA') OR contains(coverage, 'CONTROL'))
    AND status IN ('ASISTENTE', 'ASISTENTE S/RCE') AND trim(professional) IS NOT NULL
), d AS (
  SELECT specialty, count(*) AS n_patients, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
         quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max
  FROM (SELECT specialty, patient_id, count(*) AS n FROM v WHERE patient_id IS NOT NULL GROUP BY ALL) GROUP BY 1
)
SELECT t.specialty, CAST(coalesce(d.n_patients, 0) AS BIGINT) AS n_patients, d.mean, d.std, CAST(d.min AS BIGINT) AS min,
       d.p25, d.p50, d.p75, CAST(d.max AS BIGINT) AS max, CAST(t.total_visits AS BIGINT) AS total_visits,
       (SELECT min(year) FROM v) AS first_year, (SELECT max(year) FROM v) AS last_year
FROM (SELECT specialty, count(*) AS total_visits FROM v GROUP BY 1) t LEFT JOIN d USING (specialty)
