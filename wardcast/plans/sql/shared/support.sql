-- Support-service stage: exam feeds by care setting, the base patients of each
-- setting, uptake and exams per user, expert overrides and projected exams.
-- uses: outpatient, emergency, beds, calendar
exam_rows AS (
  SELECT exam_id, feed, patient_id, exam_year AS year, item,
         CASE
           WHEN feed IN ('lab', 'transfusion') AND setting = 'AC' THEN 'inpatient'
           WHEN feed IN ('lab', 'transfusion') AND setting = 'AA' THEN 'outpatient'
           WHEN feed = 'transfusion' AND setting = 'URG' THEN 'emergency'
           WHEN feed = 'pharmacy' AND setting = 'HOSP' THEN 'inpatient'
           WHEN feed = 'pharmacy' AND setting = 'AMB' THEN 'outpatient'
           WHEN feed IN ('imaging', 'pathology') AND setting = 'HOSPITALIZADO' THEN 'inpatient'
           WHEN feed IN ('imaging', 'pathology') AND setting = 'AMBULATORIO' THEN 'outpatient'
           WHEN feed IN ('imaging', 'pathology') AND setting = 'URGENCIA' THEN 'emergency'
         END AS setting,
         CAST(CASE WHEN feed = 'pathology' THEN quantity ELSE 1 END AS DOUBLE) AS amount
  FROM exams WHERE NOT (feed = 'pathology' AND item IS NULL)
),
stay_rows AS (
  SELECT patient_id, CAST(year(discharge_date) AS INTEGER) AS year,
         CAST(CASE WHEN discharge_date - admit_date = 0 THEN 1 ELSE discharge_date - admit_date END AS INTEGER) AS stay_days
  FROM discharges WHERE activity_type = 1
),
base_rows AS (
  SELECT 'inpatient' AS setting, year, patient_id FROM stay_rows
  UNION ALL SELECT 'outpatient', year, patient_id FROM medical_visits
  UNION ALL SELECT 'emergency', visit_year, patient_id FROM emergency_visits
),
base_patients AS (
  SELECT setting, year, count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients
  FROM base_rows GROUP BY ALL
),
base_ids AS (SELECT DISTINCT setting, year, patient_id FROM base_rows WHERE patient_id IS NOT NULL),
exam_uptake AS (
  SELECT e.feed, e.item, e.setting, e.year,
         count(DISTINCT b.patient_id) AS users, count(DISTINCT b.patient_id) / CAST(any_value(p.patients) AS DOUBLE) AS uptake
  FROM exam_rows e
  JOIN base_patients p ON p.setting = e.setting AND p.year = e.year
  LEFT JOIN base_ids b ON b.setting = e.setting AND b.year = e.year AND b.patient_id = e.patient_id
  WHERE e.setting IS NOT NULL GROUP BY ALL
),
exams_per_patient AS (
  SELECT feed, item, setting, year, count(*) AS n_users, avg(exams) AS mean, stddev_samp(exams) AS std,
         quantile_cont(exams, 0.75) AS p75, max(exams) AS max
  FROM (SELECT feed, item, setting, year, patient_id, sum(coalesce(amount, 0)) AS exams FROM exam_rows
        WHERE setting IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
select_metrics AS (
  SELECT feed, item, setting, max(uptake) AS uptake, max(p75) AS per_user FROM (
    SELECT feed, item, setting, uptake, NULL AS p75 FROM exam_uptake
    UNION ALL SELECT feed, item, setting, NULL, p75 FROM exams_per_patient)
  GROUP BY ALL
),
chosen_override AS (
  SELECT * FROM metric_overrides QUALIFY row_number() OVER (PARTITION BY item ORDER BY note DESC) = 1
),
override_metrics AS (
  SELECT m.feed, m.item, m.setting,
         CASE WHEN m.setting = 'inpatient' THEN coalesce(o.uptake_inpatient, m.uptake)
              WHEN m.setting = 'outpatient' THEN coalesce(o.uptake_outpatient, m.uptake) ELSE m.uptake END AS uptake,
         CASE WHEN m.setting = 'inpatient' THEN coalesce(o.per_user_inpatient, m.per_user)
              WHEN m.setting = 'outpatient' THEN coalesce(o.per_user_outpatient, m.per_user) ELSE m.per_user END AS per_user,
         CASE WHEN m.setting IN ('inpatient', 'outpatient') THEN o.note END AS note
  FROM select_metrics m LEFT JOIN chosen_override o ON o.item = m.item
),
setting_patients AS (
  SELECT 'inpatient' AS setting, year, sum(cases) AS patients FROM pathway_cases
  WHERE pathway = 'hospitalizados' AND year IN (2025, 2030, 2040) GROUP BY year
  UNION ALL
  SELECT 'outpatient', year, sum(patients) FROM specialty_patients
  WHERE kind = 'medical' AND year IN (2025, 2030, 2040) GROUP BY year
  UNION ALL
  SELECT 'emergency', year, sum(population * user_share) FROM emergency_demand GROUP BY year
),
project_exams AS (
  SELECT m.feed, m.item, m.setting, CAST(s.year AS INTEGER) AS year, s.patients, s.patients * m.uptake * m.per_user AS exams
  FROM override_metrics m JOIN setting_patients s USING (setting)
  WHERE m.uptake IS NOT NULL AND m.per_user IS NOT NULL
),
intensity_base AS (
  SELECT patient_id, year, sum(stay_days) AS bed_days FROM stay_rows WHERE patient_id IS NOT NULL GROUP BY ALL
  HAVING sum(stay_days) > 0
),
intensity_exams AS (
  SELECT feed, year, patient_id, count(*) AS n FROM exam_rows
  WHERE feed IN ('lab', 'pharmacy') AND setting = 'inpatient' GROUP BY ALL
),
intensity_ratio AS (
  SELECT f.feed, b.year, count(*) AS n, avg(coalesce(e.n, 0) / b.bed_days) AS mean,
         stddev_samp(coalesce(e.n, 0) / b.bed_days) AS std,
         quantile_cont(coalesce(e.n, 0) / b.bed_days, 0.75) AS p75, max(coalesce(e.n, 0) / b.bed_days) AS max,
         any_value(x.exam_patients) AS exam_patients
  FROM intensity_base b
  CROSS JOIN (VALUES ('lab'), ('pharmacy')) f(feed)
  JOIN (SELECT feed, year, count(DISTINCT patient_id) AS exam_patients FROM intensity_exams GROUP BY ALL) x
    ON x.feed = f.feed AND x.year = b.year
  LEFT JOIN intensity_exams e ON e.feed = f.feed AND e.year = b.year AND e.patient_id = b.patient_id
  GROUP BY ALL HAVING count(*) >= 2
),
room_visits AS (
  SELECT p.year, sum(p.patients * coalesce(d.p75, 1.0)) AS visits
  FROM (SELECT specialty, year, sum(patients) AS patients FROM specialty_patients
        WHERE kind = 'medical' AND patient_group IN (1, 2) AND year IN (2025, 2030, 2040) GROUP BY ALL) p
  LEFT JOIN visit_distribution d USING (specialty) GROUP BY p.year
),
planning_years AS (SELECT * FROM (VALUES (2025), (2030), (2040)) t(year)),
lab_demand AS (
  SELECT y.year, b.bed_days, (SELECT max(p75) FROM intensity_ratio WHERE feed = 'lab') AS per_bed_day,
         v.visits AS medical_visits, e.visits AS er_visits
  FROM planning_years y
  LEFT JOIN (SELECT year, sum(bed_days) AS bed_days FROM bed_demand GROUP BY year) b USING (year)
  LEFT JOIN room_visits v USING (year)
  LEFT JOIN (SELECT year, sum(population * user_share * visits_each) AS visits FROM emergency_demand GROUP BY year) e USING (year)
),
triage_bands AS (
  SELECT t.year, sum(t.total * s.share) FILTER (WHERE s.category IN ('C1', 'C2', 'C3')) AS c1_c3,
         sum(t.total * s.share) FILTER (WHERE s.category IN ('C4', 'C5')) AS c4_c5
  FROM (SELECT year, sum(population * user_share * visits_each) AS total FROM emergency_demand GROUP BY year) t
  CROSS JOIN peak_shares s GROUP BY t.year
),
pharmacy_demand AS (
  SELECT l.year, l.bed_days, (SELECT max(p75) FROM intensity_ratio WHERE feed = 'pharmacy') AS per_bed_day,
         l.medical_visits, coalesce(t.c1_c3, 0) AS c1_c3, coalesce(t.c4_c5, 0) AS c4_c5
  FROM lab_demand l LEFT JOIN triage_bands t USING (year)
),
current_production AS (
  SELECT feed, year,
         CAST(CASE WHEN feed = 'pathology' THEN sum(amount)
                   WHEN feed IN ('lab', 'pharmacy') THEN
                     CASE WHEN count(*) FILTER (WHERE setting = 'inpatient') > 0
                           AND count(*) FILTER (WHERE setting = 'outpatient') > 0
                          THEN count(*) FILTER (WHERE setting IN ('inpatient', 'outpatient')) END
                   ELSE count(*) END AS DOUBLE) AS produced
  FROM exam_rows GROUP BY feed, year
)
