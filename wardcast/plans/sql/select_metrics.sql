-- Highest yearly uptake and highest yearly exams-per-user 75th percentile per item and setting.
-- uses: support
SELECT feed, item, setting, uptake, per_user FROM select_metrics
