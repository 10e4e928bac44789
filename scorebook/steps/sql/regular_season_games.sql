-- uses: game
SELECT * FROM game WHERE gametype = 'R'
