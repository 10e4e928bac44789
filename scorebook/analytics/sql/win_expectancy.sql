-- uses: batting_situations
SELECT inning, half, margin, count(*) AS situations, count(*) FILTER (won) AS wins, wins / situations AS win_share
FROM batting_situations
GROUP BY inning, half, margin
