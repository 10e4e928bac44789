-- uses: described_lines
SELECT src_seq, startbase, endbase, eventtype, is_firsttothird FROM described_lines
