-- uses: latest_snapshot, game, linescore, runner_play
SELECT gamepk, snapshot, awayteamscore, hometeamscore,
    (SELECT count(*) FROM linescore WHERE linescore.gamepk = game.gamepk) AS halves,
    (SELECT count(*) FROM runner_play WHERE runner_play.gamepk = game.gamepk) AS plays
FROM game JOIN latest_snapshot USING (gamepk)
