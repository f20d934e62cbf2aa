-- Share of each setting's patients who had each exam, per feed, item, setting and year.
-- uses: support
SELECT feed, item, setting, year, CAST(users AS BIGINT) AS users, uptake FROM exam_uptake
