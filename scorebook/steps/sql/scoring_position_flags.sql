-- uses: described_lines
SELECT src_seq, startbase, is_risp FROM described_lines
