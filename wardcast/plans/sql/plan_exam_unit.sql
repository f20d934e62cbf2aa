-- Projected transfusion exams by item, setting and year, with a total per setting and year.
-- uses: support
SELECT feed, item, setting, year, patients, exams FROM project_exams WHERE feed = 'transfusion'
UNION ALL
SELECT 'transfusion', 'Total', s.setting, CAST(s.year AS INTEGER), s.patients, t.exams
FROM (SELECT setting, year, sum(exams) AS exams FROM project_exams WHERE feed = 'transfusion' GROUP BY ALL) t
JOIN setting_patients s ON s.setting = t.setting AND s.year = t.year
