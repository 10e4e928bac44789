-- One row per record and usual column: its text, and the same text again if it converts to the column's type.
-- uses: parsed_files
WITH records AS (
    SELECT feed, snapshot, kind, header, usual_header,
        generate_subscripts(lines[2:], 1)::BIGINT AS line_no, unnest(lines[2:]) AS fields
    FROM parsed_files
    WHERE reason IS NULL
), named AS (
    SELECT feed, snapshot, kind, line_no,
        if(name IN ('start', 'end'), name || '_text', lower(name)) AS column_name,
        nullif(fields[list_position(header, name)], '') AS raw_value
    FROM (SELECT *, unnest(usual_header) AS name FROM records)
)
SELECT *,
    if(CASE
        WHEN column_name IN ('gamepk', 'sportid', 'awayteamid', 'hometeamid', 'venueid', 'battingteamid', 'runnerid',
                'responsiblepitcherid')
            THEN regexp_full_match(raw_value, '-?\d+(\.0)?') AND try_cast(raw_value AS BIGINT) IS NOT NULL
        WHEN column_name IN ('awayteamscore', 'hometeamscore', 'scheduledinnings', 'inning', 'half', 'runs', 'hits',
                'errors', 'leftonbase', 'atbatindex', 'playindex', 'outnumber')
            THEN regexp_full_match(raw_value, '-?\d+(\.0)?') AND try_cast(raw_value AS INT) IS NOT NULL
        WHEN column_name IN ('isout', 'isscoringevent', 'rbi', 'earned', 'teamunearned')
            THEN lower(raw_value) IN ('true', 'false')
        WHEN column_name = 'gamedate'
            THEN strftime(try_strptime(raw_value, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = raw_value
        WHEN column_name = 'officialdate' THEN strftime(try_strptime(raw_value, '%Y-%m-%d'), '%Y-%m-%d') = raw_value
        ELSE true
    END, raw_value, NULL) AS accepted_value
FROM named
