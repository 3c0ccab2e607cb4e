WITH nodes AS (
    SELECT day, collector, count(*) AS row_count,
           count(*) FILTER (row_key IS NULL OR ts NOT BETWEEN start - 86400 AND start + 86399) AS fault_count
    FROM dated_rows
    WHERE source_table = 'daily_hardware'
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(peer.row_count) AS peer_rows, sum(peer.fault_count) AS peer_faults
    FROM nodes own LEFT JOIN nodes peer ON own.day = peer.day AND own.collector IS DISTINCT FROM peer.collector
    GROUP BY ALL
)
SELECT day, collector, row_count, fault_count,
       fault_count / row_count AS fault_rate, peer_faults / peer_rows AS peer_rate,
       coalesce(fault_rate - peer_rate > 4 * sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / peer_rows)), false)
           AS is_suspect
FROM (SELECT *, (fault_count + peer_faults) / (row_count + peer_rows) AS pooled FROM compared)
