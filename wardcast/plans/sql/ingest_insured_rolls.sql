-- Insurer roll rows that pass validation, with their year.
SELECT roll_line_id, CAST(month_stamp // 100 AS INTEGER) AS year, month_stamp, holder_type, bracket, sex, age_band,
       nationality, region, commune, beneficiaries
FROM insured_rolls
WHERE month_stamp BETWEEN 100000 AND 999999 AND month_stamp % 100 BETWEEN 1 AND 12
  AND beneficiaries >= 1 AND region IS NOT NULL AND upper(trim(region)) <> 'DESCONOCIDA'
QUALIFY row_number() OVER (PARTITION BY roll_line_id ORDER BY month_stamp) = 1
