-- Lab exams and pharmacy prescriptions per bed-day of each inpatient-year, described per year.
-- uses: support
SELECT feed, year, CAST(n AS BIGINT) AS n, mean, std, p75, max, CAST(exam_patients AS BIGINT) AS exam_patients
FROM intensity_ratio
