-- uses: parsed_files, locate_game_files
SELECT feed, snapshot, kind, reason, count(gamepk) AS games_affected
FROM parsed_files LEFT JOIN locate_game_files USING (feed, snapshot)
WHERE reason IS NOT NULL
GROUP BY ALL
