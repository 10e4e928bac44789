-- uses: batting_situations, win_expectancy
SELECT gamepk, inning, half, battingteamid, win_share AS chance_before,
    CASE lead(battingteamid) OVER in_order = battingteamid
        WHEN true THEN lead(win_share) OVER in_order
        WHEN false THEN 1 - lead(win_share) OVER in_order
        ELSE won::DOUBLE
    END AS chance_after
FROM batting_situations JOIN win_expectancy USING (inning, half, margin)
WINDOW in_order AS (PARTITION BY gamepk ORDER BY inning, half)
