-- uses: described_lines
SELECT src_seq, endbase, is_out, reachedbase FROM described_lines
