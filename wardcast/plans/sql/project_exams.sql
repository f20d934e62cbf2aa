-- Projected exams by feed, item, setting and planning year.
-- uses: support
SELECT feed, item, setting, year, patients, exams FROM project_exams
