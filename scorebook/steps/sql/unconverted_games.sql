-- uses: parsed_fields
PIVOT (SELECT * FROM parsed_fields WHERE kind = 'games')
ON column_name IN ('gamepk', 'gamedate', 'officialdate', 'sportid', 'gametype', 'codedgamestate', 'detailedstate',
    'awayteamid', 'awayteamname', 'awayteamscore', 'hometeamid', 'hometeamname', 'hometeamscore', 'venueid',
    'venuename', 'scheduledinnings')
USING max(raw_value)
GROUP BY feed, snapshot, line_no
