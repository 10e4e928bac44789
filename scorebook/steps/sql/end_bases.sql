-- uses: described_lines
SELECT src_seq, end_text, outbase, is_out, endbase FROM described_lines
