-- uses: game
SELECT gamepk, awayteamscore, hometeamscore,
    awayteamscore > hometeamscore AS away_won, awayteamscore < hometeamscore AS home_won
FROM game
