-- The 20 exam items with the most rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item) AS INTEGER) AS rank, item, CAST(count(*) AS BIGINT) AS rows
FROM exams GROUP BY item ORDER BY rows DESC, item LIMIT 20
