-- Occurrence of each named pattern by specialty, with the 75th-percentile theatre time of matches.
-- uses: theatres
WITH p AS (SELECT * FROM (VALUES ('complicacion', 'complicaci'), ('revision', 'REVISI')) v(pattern_name, pattern)),
m AS (
  SELECT p.pattern_name, s.specialty, s.hours,
         coalesce(regexp_matches(s.operation_name, p.pattern), false)
         OR coalesce(regexp_matches(s.dx2_text, p.pattern), false) AS hit
  FROM surgery_rows s, p
), q AS (SELECT pattern_name, quantile_cont(hours, 0.75) AS p75_hours FROM m WHERE hit AND hours IS NOT NULL GROUP BY 1)
SELECT m.pattern_name, specialty, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matches, CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE hit) / CAST(count(*) AS DOUBLE) AS ratio, any_value(q.p75_hours) AS p75_hours
FROM m LEFT JOIN q USING (pattern_name) GROUP BY m.pattern_name, specialty
