-- uses: described_lines
SELECT src_seq, eventtype, is_home_run FROM described_lines
