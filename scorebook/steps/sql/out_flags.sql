SELECT src_seq, isout AS is_out, isout IS TRUE AS put_out FROM raw_runners
