-- Codes each tracer stands for, and every history diagnosis code regrouped
-- by following contained-code rules to their end.
code_set AS (
  SELECT DISTINCT tracer_code, code, is_own FROM (
    SELECT trim(split_part(tracer, ' - ', 1)) AS tracer_code, trim(split_part(tracer, ' - ', 1)) AS code, true AS is_own
    FROM tracers
    UNION ALL
    SELECT tracer_code, trim(item), false FROM (
      SELECT trim(split_part(tracer, ' - ', 1)) AS tracer_code, unnest(string_split(contained_codes, ',')) AS item
      FROM tracers WHERE contained_codes IS NOT NULL)
    WHERE trim(item) <> '')
),
dx_codes AS (
  SELECT upper(trim(dx)) AS code FROM discharges WHERE dx IS NOT NULL
  UNION SELECT upper(trim(dx)) FROM surgeries WHERE dx IS NOT NULL
),
code_rules AS (
  SELECT upper(code) AS src, min(tracer_code) AS dst FROM code_set WHERE NOT is_own GROUP BY upper(code)
),
rule_walk AS (
  SELECT code, code AS cur, 0 AS steps, [code] AS seen FROM dx_codes
  UNION ALL
  SELECT w.code, r.dst, w.steps + 1, list_append(w.seen, r.dst)
  FROM rule_walk w JOIN code_rules r ON r.src = w.cur
  WHERE NOT list_contains(w.seen, r.dst)
),
regrouped AS (
  SELECT code, arg_max(cur, steps) AS group_code, CAST(max(steps) AS INTEGER) AS steps_taken,
         arg_max(cur, steps) IN (SELECT upper(code) FROM code_set WHERE is_own) AS is_tracer
  FROM rule_walk GROUP BY code
)
