-- uses: latest_snapshot
SELECT gamepk, atbatindex, playindex, runnerid,
    if(atbatindex IS NULL OR playindex IS NULL OR runnerid IS NULL, 'null_key', 'repeated') AS problem,
    count(*) AS row_count
FROM raw_runners SEMI JOIN latest_snapshot USING (gamepk, snapshot)
GROUP BY gamepk, atbatindex, playindex, runnerid
HAVING problem = 'null_key' OR row_count > 1
