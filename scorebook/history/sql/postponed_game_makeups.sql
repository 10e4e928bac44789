-- uses: listings, game
WITH postponed AS (
    SELECT gamepk, count(*) AS postponements, min(snapshot) AS first_postponed,
        first(gamedate ORDER BY snapshot) AS planned
    FROM listings
    WHERE codedgamestate = 'D'
    GROUP BY gamepk
)
SELECT gamepk, postponements, first_postponed,
    CASE codedgamestate WHEN 'F' THEN 'played' WHEN 'C' THEN 'cancelled' ELSE 'open' END AS outcome,
    if(outcome = 'played', timezone('UTC', gamedate)::DATE - timezone('UTC', planned)::DATE, NULL)::INT AS days_late
FROM postponed JOIN game USING (gamepk)
