-- uses: parsed_records
SELECT feed, snapshot, line_no, field['gamepk']::BIGINT AS gamepk, field['inning']::INT AS inning,
    field['half']::INT AS half, field['battingteamid']::BIGINT AS battingteamid, field['runs']::INT AS runs,
    field['hits']::INT AS hits, field['errors']::INT AS errors, field['leftonbase']::INT AS leftonbase
FROM parsed_records
WHERE kind = 'linescores'
