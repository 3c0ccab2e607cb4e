WITH sims AS (
    SELECT row_key, trim(imsi, $PADDING) AS sim, max(time) AS seen FROM sightings
    WHERE time IS NOT NULL AND sim NOT IN ('', 'null') GROUP BY 1, 2
)
SELECT row_key, sim AS current_imsi, seen AS current_seen,
       lead(sim) OVER newest AS previous_imsi, lead(seen) OVER newest AS previous_seen
FROM sims
WINDOW newest AS (PARTITION BY row_key ORDER BY seen DESC, sim DESC)
QUALIFY row_number() OVER newest = 1 AND previous_imsi IS NOT NULL
