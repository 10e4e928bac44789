WITH known AS (
    SELECT *
    FROM (SELECT DISTINCT snapshot[:7] AS as_of_month FROM raw_games) JOIN raw_games ON snapshot[:7] <= as_of_month
    WHERE gamepk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_month, gamepk ORDER BY snapshot DESC, src_seq DESC) = 1
)
SELECT as_of_month, if(hometeamscore > awayteamscore, hometeamid, awayteamid) AS team_id, count(*) AS wins
FROM known
WHERE gametype = 'R' AND hometeamscore <> awayteamscore AND team_id IS NOT NULL
GROUP BY ALL
