-- uses: described_lines
SELECT src_seq, startbase, endbase, eventtype, is_secondtohome FROM described_lines
