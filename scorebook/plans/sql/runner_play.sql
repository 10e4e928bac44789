-- uses: last_legs
SELECT gamepk, atbatindex, playindex, runnerid, playid, runnerfullname, startbase, endbase, reachedbase, is_out,
    eventtype, movementreason, is_risp, is_firsttothird, is_secondtohome
FROM last_legs
