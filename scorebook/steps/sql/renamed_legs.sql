SELECT * EXCLUDE (eventtype) RENAME (isout AS is_out, event AS eventtype) FROM raw_runners
