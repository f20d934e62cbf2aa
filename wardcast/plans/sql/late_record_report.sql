-- Rows, late rows (more than one day) and longest lag per source and event month.
WITH r AS (
  SELECT 'visits' AS source, visit_date AS event_date, CAST(recorded_at AS DATE) AS rec FROM visits
  UNION ALL
  SELECT 'emergency_visits', CAST(arrived_at AS DATE), CAST(recorded_at AS DATE) FROM emergency_visits
)
SELECT source, CAST(date_trunc('month', event_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rec - event_date > 1) AS BIGINT) AS late_rows,
       CAST(max(rec - event_date) AS INTEGER) AS max_lag_days
FROM r GROUP BY ALL
