-- Bed and theatre metrics per tracer, with expert and borrowed values.
-- uses: theatres, beds, cases
WITH own AS (
  SELECT r.tracer_code, s.per_patient, s.mean_stay,
         CASE WHEN r.tracer_code = 'A13' THEN 4.0 ELSE o.p75 END AS ops_per_patient,
         d.p75_hours AS hours_per_operation, r.tracer_code = 'A13' AS is_expert
  FROM rates r
  LEFT JOIN discharge_period_summary s ON s.group_code = r.tracer_code AND s.period = 'total'
  LEFT JOIN operations_per_patient o ON o.group_code = r.tracer_code AND o.year = 2024
  LEFT JOIN duration_percentile d ON d.group_code = r.tracer_code
)
SELECT w.tracer_code, m.per_patient, m.mean_stay, CAST(m.ops_per_patient AS DOUBLE) AS ops_per_patient, m.hours_per_operation,
       CASE WHEN m.tracer_code <> w.tracer_code THEN m.tracer_code END AS donor, m.is_expert
FROM own w JOIN own m ON m.tracer_code =
  CASE WHEN w.tracer_code = 'M122' AND EXISTS (SELECT 1 FROM rates WHERE tracer_code = 'N28') THEN 'N28' ELSE w.tracer_code END
