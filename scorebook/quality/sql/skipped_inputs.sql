-- uses: parsed_files, locate_game_files, scan_linescores
SELECT feed, snapshot, kind, NULL::BIGINT AS gamepk, reason FROM parsed_files WHERE reason IS NOT NULL
UNION ALL
SELECT feed, snapshot, 'linescores', gamepk, 'team_count'
FROM locate_game_files LEFT JOIN scan_linescores USING (feed, snapshot, gamepk)
GROUP BY feed, snapshot, gamepk
HAVING count(DISTINCT battingteamid) <> 2 OR count(battingteamid) < count(*)
