-- Every spelling of a base in the raw lines, and the empty one, with the station that it stands for.
SELECT spelling,
    CASE
        WHEN spelling = '' THEN 'B'
        WHEN contains(spelling, '1') THEN '1B'
        WHEN contains(spelling, '2') THEN '2B'
        WHEN contains(spelling, '3') THEN '3B'
        WHEN regexp_matches(lower(spelling), 'score|home') THEN 'HM'
        ELSE spelling
    END AS station
FROM (SELECT DISTINCT unnest([start_text, end_text, outbase, '']) AS spelling FROM raw_runners)
WHERE spelling IS NOT NULL
