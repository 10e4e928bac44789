-- uses: runner_play, game
SELECT runner_play.*, gametype FROM runner_play JOIN game USING (gamepk)
