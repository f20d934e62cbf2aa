-- Tracers that no portfolio row lists.
SELECT DISTINCT trim(split_part(tracer, ' - ', 1)) AS tracer_code FROM tracers
WHERE trim(split_part(tracer, ' - ', 1)) NOT IN (
  SELECT trim(unnest(string_split(dx_list, ','))) FROM portfolio WHERE dx_list IS NOT NULL
)
