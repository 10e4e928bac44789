-- uses: parsed_records
SELECT feed, snapshot, line_no, field['gamepk']::BIGINT AS gamepk, field['atbatindex']::INT AS atbatindex,
    field['playindex']::INT AS playindex, field['playid'] AS playid, field['runnerid']::BIGINT AS runnerid,
    field['runnerfullname'] AS runnerfullname, field['originbase'] AS originbase, field['start_text'] AS start_text,
    field['end_text'] AS end_text, field['event'] AS event, field['eventtype'] AS eventtype,
    field['movementreason'] AS movementreason, field['isout']::BOOLEAN AS isout, field['outbase'] AS outbase,
    field['outnumber']::INT AS outnumber, field['isscoringevent']::BOOLEAN AS isscoringevent,
    field['rbi']::BOOLEAN AS rbi, field['earned']::BOOLEAN AS earned, field['teamunearned']::BOOLEAN AS teamunearned,
    field['responsiblepitcherid']::BIGINT AS responsiblepitcherid
FROM parsed_records
WHERE kind = 'runners'
