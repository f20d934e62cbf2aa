-- Outpatient stage: medical visit history per specialty, portfolio items
-- matched to pathway cases, and projected patients per specialty.
-- uses: cases
medical_specialties AS (
  SELECT upper(strip_accents(trim(specialty))) AS k, min(trim(specialty)) AS specialty
  FROM portfolio WHERE kind = 'medical' GROUP BY 1
),
medical_visits AS (
  SELECT v.visit_id, v.patient_id, v.visit_date, v.visit_year AS year, s.specialty
  FROM visits v LEFT JOIN medical_specialties s
    ON s.k = regexp_replace(regexp_replace(upper(strip_accents(trim(v.unit_desc))), '^POLI ', ''), ' (ADULTO|INFANTIL)$', '')
  WHERE v.kind = 'medical'
),
visit_distribution AS (
  SELECT t.specialty, coalesce(d.n_patients, 0) AS n_patients, d.mean, d.std, d.min, d.p25, d.p50, d.p75, d.max,
         t.total_visits, y.first_year, y.last_year
  FROM (SELECT specialty, count(*) AS total_visits FROM medical_visits WHERE specialty IS NOT NULL GROUP BY 1) t
  LEFT JOIN (
    SELECT specialty, count(*) AS n_patients, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
           quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max
    FROM (SELECT specialty, patient_id, count(*) AS n FROM medical_visits
          WHERE specialty IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL)
    GROUP BY 1) d USING (specialty)
  CROSS JOIN (SELECT min(year) AS first_year, max(year) AS last_year FROM medical_visits WHERE specialty IS NOT NULL) y
),
portfolio_items AS (
  SELECT kind, trim(specialty) AS specialty, patient_group, trim(pathway) AS pathway, attend_share, trim(item) AS dx
  FROM (SELECT *, unnest(string_split(dx_list, ',')) AS item FROM portfolio)
  WHERE trim(item) <> ''
),
specialty_patients AS (
  SELECT i.kind, i.specialty, i.patient_group, c.year, sum(c.cases * i.attend_share) AS patients
  FROM portfolio_items i JOIN pathway_cases c ON c.pathway = i.pathway AND c.tracer_code = i.dx
  GROUP BY ALL
)
