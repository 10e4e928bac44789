-- uses: scan_games
SELECT feed, gamepk, max(snapshot) AS snapshot, count(DISTINCT snapshot) AS snapshots,
    concat(feed, '/', max(snapshot), '/sport_1/games.csv') AS games_path,
    concat(feed, '/', max(snapshot), '/sport_1/linescores.csv') AS linescores_path,
    concat(feed, '/', max(snapshot), '/sport_1/runners.csv') AS runners_path
FROM scan_games
WHERE gamepk IS NOT NULL
GROUP BY feed, gamepk
