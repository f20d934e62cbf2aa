-- Population stage: clean census and insurer rows, strata, persons by cohort,
-- insured shares with borrowing, projected insured population.
census_long AS (
  SELECT commune_code, region_name,
         regexp_replace(commune_name, '^\s+|\s+$', '', 'g') AS name_trim,
         age, sex, CAST(substr(yr, 5) AS INTEGER) AS year, CAST(persons AS BIGINT) AS persons
  FROM (UNPIVOT (SELECT * FROM census WHERE commune_code <> 0)
        ON COLUMNS('^pop_[0-9]{4}$') INTO NAME yr VALUE persons)
),
census_titled AS (
  SELECT *,
         array_to_string(list_transform(range(1, length(name_trim) + 1), lambda i:
           CASE WHEN i = 1 OR NOT regexp_matches(substr(name_trim, i - 1, 1), '^\p{L}$')
                THEN upper(substr(name_trim, i, 1)) ELSE lower(substr(name_trim, i, 1)) END), '') AS commune
  FROM census_long
),
communes AS (
  SELECT commune_code, max(region_name) AS region, min(commune) AS commune, min(upper(name_trim)) AS commune_key,
         list_extract(['Distrito Norte', 'Distrito Oriente', 'Distrito Sur', 'Distrito Poniente',
                       'Distrito Centro', 'Distrito Sur Oriente', 'Distrito Occidente'],
                      CAST((((commune_code - 4001) % 7) + 7) % 7 + 1 AS INTEGER)) AS district
  FROM census_titled GROUP BY commune_code
),
strata AS (
  SELECT commune_code, 'Pais' AS stratum, 'country' AS level FROM communes
  UNION ALL SELECT commune_code, region, 'region' FROM communes WHERE region IS NOT NULL
  UNION ALL SELECT commune_code, district, 'district' FROM communes WHERE region = 'Región Central'
  UNION ALL SELECT commune_code, commune, 'commune' FROM communes
            WHERE region = 'Región Central' AND district = 'Distrito Norte'
),
cohort_names AS (
  SELECT * FROM (VALUES ('todos'), ('hombres'), ('mujeres'), ('recien_nacidos_vivos'),
    ('recien_nacidos_vivos_hombres'), ('hasta_3'), ('hasta_10'), ('entre_1_y_14'), ('entre_0_y_15'),
    ('entre_10_y_18'), ('entre_15_y_18'), ('entre_0_y_18'), ('entre_0_y_19')) t(cohort)
),
census_in_cohort AS (
  SELECT k.cohort, c.commune_code, c.year, c.persons
  FROM census_long c, cohort_names k
  WHERE CASE k.cohort
    WHEN 'todos' THEN true WHEN 'hombres' THEN c.sex = 1 WHEN 'mujeres' THEN c.sex = 2
    WHEN 'recien_nacidos_vivos' THEN c.age = 0 WHEN 'recien_nacidos_vivos_hombres' THEN c.age = 0 AND c.sex = 1
    WHEN 'hasta_3' THEN c.age <= 3 WHEN 'hasta_10' THEN c.age <= 10
    WHEN 'entre_1_y_14' THEN c.age BETWEEN 1 AND 14 WHEN 'entre_0_y_15' THEN c.age BETWEEN 0 AND 15
    WHEN 'entre_10_y_18' THEN c.age BETWEEN 10 AND 18 WHEN 'entre_15_y_18' THEN c.age BETWEEN 15 AND 18
    WHEN 'entre_0_y_18' THEN c.age <= 18 WHEN 'entre_0_y_19' THEN c.age <= 19 END
),
census_cells AS (
  SELECT i.cohort, s.stratum, i.year, sum(i.persons) AS persons
  FROM census_in_cohort i JOIN strata s USING (commune_code) GROUP BY ALL
),
census_by_cohort AS (
  SELECT k.cohort, s.stratum, y.year, CAST(coalesce(c.persons, 0) AS BIGINT) AS persons
  FROM cohort_names k
  CROSS JOIN (SELECT DISTINCT stratum FROM strata) s
  CROSS JOIN (SELECT range AS year FROM range(2017, 2041)) y
  LEFT JOIN census_cells c ON c.cohort = k.cohort AND c.stratum = s.stratum AND c.year = y.year
),
insured_clean AS (
  SELECT roll_line_id,
         CAST(substr(CAST(month_stamp AS VARCHAR), 1, 4) AS INTEGER) AS year,
         upper(trim(region)) AS region, upper(trim(sex)) AS sex,
         upper(trim(commune)) AS commune_key,
         CASE WHEN trim(age_band) = 'Más de 99 años' THEN 99
              ELSE TRY_CAST(regexp_extract(age_band, '^\s*([0-9]+)', 1) AS INTEGER) END AS band,
         beneficiaries
  FROM insured_rolls
  WHERE region IS NOT NULL AND upper(trim(region)) <> 'DESCONOCIDA'
),
insured_in_cohort AS (
  SELECT k.cohort, s.stratum, i.year, i.beneficiaries
  FROM insured_clean i
  JOIN communes c ON c.commune_key = i.commune_key
  JOIN strata s ON s.commune_code = c.commune_code
  CROSS JOIN cohort_names k
  WHERE coalesce(CASE k.cohort
    WHEN 'todos' THEN true WHEN 'hombres' THEN i.sex = 'HOMBRE' WHEN 'mujeres' THEN i.sex = 'MUJER'
    WHEN 'recien_nacidos_vivos' THEN i.band = 0 WHEN 'recien_nacidos_vivos_hombres' THEN i.band = 0 AND i.sex = 'HOMBRE'
    WHEN 'hasta_3' THEN i.band = 0 WHEN 'hasta_10' THEN i.band = 0
    WHEN 'entre_1_y_14' THEN i.band < 15 WHEN 'entre_0_y_15' THEN i.band < 15
    WHEN 'entre_10_y_18' THEN i.band = 0 WHEN 'entre_15_y_18' THEN i.band = 15
    WHEN 'entre_0_y_18' THEN i.band < 20 WHEN 'entre_0_y_19' THEN i.band < 20 END, false)
),
insured_by_cohort AS (
  SELECT cohort, stratum, year, CAST(sum(beneficiaries) AS BIGINT) AS persons
  FROM insured_in_cohort GROUP BY ALL
),
own_share AS (
  SELECT c.cohort, c.stratum,
    max(CASE WHEN c.year = 2018 AND c.persons <> 0 THEN i.persons / c.persons END) AS share_2018,
    max(CASE WHEN c.year = 2019 AND c.persons <> 0 THEN i.persons / c.persons END) AS share_2019,
    max(CASE WHEN c.year = 2020 AND c.persons <> 0 THEN i.persons / c.persons END) AS share_2020,
    max(CASE WHEN c.year = 2021 AND c.persons <> 0 THEN i.persons / c.persons END) AS share_2021,
    max(CASE WHEN c.year = 2022 AND c.persons <> 0 THEN i.persons / c.persons END) AS share_2022,
    CASE WHEN sum(CASE WHEN c.year BETWEEN 2018 AND 2022 THEN c.persons ELSE 0 END) <> 0
         THEN sum(CASE WHEN c.year BETWEEN 2018 AND 2022 THEN coalesce(i.persons, 0) ELSE 0 END)
              / sum(CASE WHEN c.year BETWEEN 2018 AND 2022 THEN c.persons ELSE 0 END) END AS pooled_share
  FROM census_by_cohort c
  LEFT JOIN insured_by_cohort i ON i.cohort = c.cohort AND i.stratum = c.stratum AND i.year = c.year
  GROUP BY c.cohort, c.stratum
),
insured_share AS (
  SELECT o.cohort, o.stratum,
    CASE WHEN b THEN d.share_2018 ELSE o.share_2018 END AS share_2018,
    CASE WHEN b THEN d.share_2019 ELSE o.share_2019 END AS share_2019,
    CASE WHEN b THEN d.share_2020 ELSE o.share_2020 END AS share_2020,
    CASE WHEN b THEN d.share_2021 ELSE o.share_2021 END AS share_2021,
    CASE WHEN b THEN d.share_2022 ELSE o.share_2022 END AS share_2022,
    CASE WHEN b THEN d.pooled_share ELSE o.pooled_share END AS pooled_share
  FROM (SELECT *, cohort IN ('recien_nacidos_vivos', 'recien_nacidos_vivos_hombres', 'hasta_10', 'entre_1_y_14',
                             'entre_0_y_15', 'entre_10_y_18', 'entre_15_y_18', 'entre_0_y_18') AS b
        FROM own_share) o
  LEFT JOIN own_share d ON d.cohort = 'entre_0_y_19' AND d.stratum = o.stratum
),
project_insured AS (
  SELECT c.cohort, c.stratum, c.year, c.persons AS census_persons, s.pooled_share,
         c.persons * s.pooled_share AS insured_persons
  FROM census_by_cohort c JOIN insured_share s USING (cohort, stratum)
)
