-- uses: last_legs
SELECT * FROM raw_runners SEMI JOIN last_legs USING (src_seq)
