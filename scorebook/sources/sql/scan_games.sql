-- uses: parsed_records
SELECT feed, snapshot, line_no, field['gamepk']::BIGINT AS gamepk, field['gamedate']::TIMESTAMPTZ AS gamedate,
    field['officialdate']::DATE AS officialdate, field['sportid']::BIGINT AS sportid, field['gametype'] AS gametype,
    field['codedgamestate'] AS codedgamestate, field['detailedstate'] AS detailedstate,
    field['awayteamid']::BIGINT AS awayteamid, field['awayteamname'] AS awayteamname,
    field['awayteamscore']::INT AS awayteamscore, field['hometeamid']::BIGINT AS hometeamid,
    field['hometeamname'] AS hometeamname, field['hometeamscore']::INT AS hometeamscore,
    field['venueid']::BIGINT AS venueid, field['venuename'] AS venuename,
    field['scheduledinnings']::INT AS scheduledinnings
FROM parsed_records
WHERE kind = 'games'
