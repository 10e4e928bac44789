-- The games whose winner trailed on coming to bat.
-- uses: winner_deficits
SELECT * FROM winner_deficits WHERE max_deficit < 0
