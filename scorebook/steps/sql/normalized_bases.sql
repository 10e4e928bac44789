-- uses: base_spellings
SELECT src_seq, started.station AS start_text, ended.station AS end_text, put_out.station AS outbase
FROM raw_runners
JOIN base_spellings AS started ON started.spelling = coalesce(start_text, '')
JOIN base_spellings AS ended ON ended.spelling = coalesce(end_text, '')
JOIN base_spellings AS put_out ON put_out.spelling = coalesce(outbase, '')
