-- Insured persons projected on the previous and the current census edition, with one share for both.
-- uses: population
old_long AS (
  SELECT upper(trim(commune_name)) AS commune_key, region_name, age, sex,
         CAST(substr(yr, 5) AS INTEGER) AS year, CAST(persons AS BIGINT) AS persons
  FROM (UNPIVOT census_previous_edition ON COLUMNS('^pop_[0-9]{4}$') INTO NAME yr VALUE persons)
),
old_places AS (SELECT DISTINCT commune_key, region_name FROM old_long),
old_strata AS (
  SELECT commune_key, region_name, 'Pais' AS stratum FROM old_places
  UNION SELECT commune_key, region_name, region_name FROM old_places
  UNION SELECT o.commune_key, o.region_name, s.stratum
        FROM old_places o JOIN communes c USING (commune_key) JOIN strata s ON s.commune_code = c.commune_code
        WHERE s.level IN ('district', 'commune')
),
old_cells AS (
  SELECT k.cohort, s.stratum, o.year, sum(o.persons) AS persons
  FROM old_long o
  JOIN old_strata s ON s.commune_key = o.commune_key AND s.region_name IS NOT DISTINCT FROM o.region_name
  CROSS JOIN cohort_names k
  WHERE CASE k.cohort
    WHEN 'todos' THEN true WHEN 'hombres' THEN o.sex = 1 WHEN 'mujeres' THEN o.sex = 2
    WHEN 'recien_nacidos_vivos' THEN o.age = 0 WHEN 'recien_nacidos_vivos_hombres' THEN o.age = 0 AND o.sex = 1
    WHEN 'hasta_3' THEN o.age <= 3 WHEN 'hasta_10' THEN o.age <= 10
    WHEN 'entre_1_y_14' THEN o.age BETWEEN 1 AND 14 WHEN 'entre_0_y_15' THEN o.age BETWEEN 0 AND 15
    WHEN 'entre_10_y_18' THEN o.age BETWEEN 10 AND 18 WHEN 'entre_15_y_18' THEN o.age BETWEEN 15 AND 18
    WHEN 'entre_0_y_18' THEN o.age <= 18 WHEN 'entre_0_y_19' THEN o.age <= 19 END
  GROUP BY ALL
),
editions AS (
  SELECT c.cohort, c.stratum, c.year, CAST(coalesce(o.persons, 0) AS BIGINT) AS previous_persons, c.persons AS current_persons
  FROM census_by_cohort c LEFT JOIN old_cells o USING (cohort, stratum, year)
  WHERE c.year <= 2035
),
old_share AS (
  SELECT e.cohort, e.stratum, sum(coalesce(i.persons, 0)) / nullif(sum(e.previous_persons), 0) AS share
  FROM editions e LEFT JOIN insured_by_cohort i USING (cohort, stratum, year)
  WHERE e.year BETWEEN 2018 AND 2022 GROUP BY ALL
),
used_share AS (
  SELECT o.cohort, o.stratum,
         CASE WHEN o.cohort IN ('recien_nacidos_vivos', 'recien_nacidos_vivos_hombres', 'hasta_10', 'entre_1_y_14',
                                'entre_0_y_15', 'entre_10_y_18', 'entre_15_y_18', 'entre_0_y_18') THEN d.share ELSE o.share END AS share
  FROM old_share o LEFT JOIN old_share d ON d.cohort = 'entre_0_y_19' AND d.stratum = o.stratum
),
insured_editions AS (
  SELECT cohort, stratum, CAST(year AS INTEGER) AS year, previous_persons, current_persons, share,
         previous_persons * share AS previous_insured, current_persons * share AS current_insured,
         current_persons * share / nullif(previous_persons * share, 0) - 1 AS change
  FROM editions JOIN used_share USING (cohort, stratum)
)
