-- Insured persons projected on the previous and the current census edition.
-- uses: editions
SELECT * FROM insured_editions
