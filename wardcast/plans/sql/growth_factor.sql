-- Projected 2040 volume of each support service over its mean yearly production.
-- uses: support
WITH proj AS (
  SELECT 'lab' AS feed, bed_days * per_bed_day + 3 * medical_visits + 2.5 * er_visits AS v FROM lab_demand WHERE year = 2040
  UNION ALL
  SELECT 'pharmacy', bed_days * per_bed_day + 3 * medical_visits + 3 * c1_c3 + c4_c5 FROM pharmacy_demand WHERE year = 2040
  UNION ALL
  SELECT f.feed, (SELECT sum(exams) FROM project_exams p WHERE p.feed = f.feed AND p.year = 2040)
  FROM (VALUES ('imaging'), ('pathology'), ('transfusion')) f(feed)
), prod AS (
  SELECT feed, avg(produced) AS m FROM current_production WHERE NOT (feed = 'lab' AND year = 2025) GROUP BY feed
)
SELECT proj.feed, proj.v AS projected_2040, prod.m AS mean_production,
       CASE WHEN prod.m <> 0 THEN proj.v / prod.m END AS factor
FROM proj LEFT JOIN prod USING (feed)
