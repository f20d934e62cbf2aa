-- Each tracer's own code and its contained codes.
WITH t AS (SELECT trim(split_part(tracer, ' - ', 1)) AS tracer_code, contained_codes FROM tracers),
r AS (
  SELECT tracer_code, tracer_code AS code, true AS is_own FROM t
  UNION ALL
  SELECT tracer_code, trim(unnest(string_split(contained_codes, ','))) AS code, false FROM t
)
SELECT tracer_code, code, bool_or(is_own) AS is_own FROM r WHERE code <> '' GROUP BY ALL
