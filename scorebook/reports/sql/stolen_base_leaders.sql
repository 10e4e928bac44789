-- uses: steal_totals
SELECT * FROM steal_totals WHERE stolen_bases >= 35
