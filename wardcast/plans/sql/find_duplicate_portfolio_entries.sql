-- Diagnoses listed more than once for the same specialty and patient group.
WITH i AS (
  SELECT kind, trim(specialty) AS specialty, patient_group, trim(pathway) AS pathway,
         trim(unnest(string_split(dx_list, ','))) AS dx
  FROM portfolio
)
SELECT kind, specialty, patient_group, dx, CAST(count(*) AS BIGINT) AS n, list_sort(list_distinct(list(pathway))) AS pathways
FROM i WHERE dx <> '' GROUP BY ALL HAVING count(*) >= 2
