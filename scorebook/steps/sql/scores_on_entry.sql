-- uses: linescore
SELECT gamepk, inning, half, battingteamid, runs, battingteam_score FROM linescore
