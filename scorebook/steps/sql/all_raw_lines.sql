SELECT 'games' AS kind, * FROM raw_games
UNION ALL BY NAME SELECT 'linescores' AS kind, * FROM raw_linescores
UNION ALL BY NAME SELECT 'runners' AS kind, * FROM raw_runners
