-- Every raw runner line with normalized bases and base-running flags.
-- uses: base_spellings
SELECT line.* EXCLUDE (eventtype) RENAME (isout AS is_out, event AS eventtype),
    started.station AS startbase,
    ended.station AS endbase,
    if(isout, CASE endbase WHEN '2B' THEN '1B' WHEN '3B' THEN '2B' WHEN 'HM' THEN '3B' ELSE 'B' END, endbase)
        AS reachedbase,
    coalesce(regexp_matches(lower(event), 'home ?run'), false) AS is_home_run,
    startbase IN ('2B', '3B') AS is_risp,
    (startbase, endbase) = ('1B', '3B') AND NOT is_home_run AS is_firsttothird,
    (startbase, endbase) = ('2B', 'HM') AND NOT is_home_run AS is_secondtohome
FROM raw_runners AS line
JOIN base_spellings AS started ON started.spelling = coalesce(start_text, '')
JOIN base_spellings AS ended ON ended.spelling = coalesce(if(isout, outbase, end_text), '')
