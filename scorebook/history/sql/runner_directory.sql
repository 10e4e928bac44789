-- uses: runner_play
WITH usual AS (
    SELECT runnerid, runnerfullname AS usual_name
    FROM runner_play
    WHERE runnerfullname IS NOT NULL
    GROUP BY runnerid, runnerfullname
    QUALIFY row_number() OVER (PARTITION BY runnerid ORDER BY count(*) DESC, runnerfullname) = 1
)
SELECT runnerid, usual_name, count(DISTINCT runnerfullname) AS spellings,
    if(usual_name IS NULL, 0, count(*) OVER (PARTITION BY usual_name) - 1) AS namesakes,
    count(*) AS plays, count(DISTINCT gamepk) AS games
FROM runner_play LEFT JOIN usual USING (runnerid)
GROUP BY runnerid, usual_name
