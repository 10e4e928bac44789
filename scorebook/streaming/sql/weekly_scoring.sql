-- uses: game
SELECT timezone('UTC', gamedate)::DATE - days_in::INT AS window_start, count(*) AS games,
    sum(awayteamscore::BIGINT + hometeamscore)::BIGINT AS runs
FROM (SELECT *, unnest(range(7)) AS days_in FROM game)
WHERE gamedate IS NOT NULL AND awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
GROUP BY window_start
