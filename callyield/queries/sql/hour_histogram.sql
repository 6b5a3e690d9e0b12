WITH hours AS (SELECT hour(start_ts) AS h FROM logged WHERE start_ts IS NOT NULL),
bins AS (
    SELECT unnest(range(24))::INT AS bin, lo, hi
    FROM (
        SELECT min(h) - if(min(h) = max(h), 0.5, 0) AS lo,
               max(h) + if(min(h) = max(h), 0.5, 0) AS hi
        FROM hours
        HAVING count(*) > 0
    )
)
SELECT bin, (lo + bin * (hi - lo) / 24)::DOUBLE AS lower_edge,
       (lo + (bin + 1) * (hi - lo) / 24)::DOUBLE AS upper_edge,
       (
           SELECT count(*) FROM hours
           WHERE bin * (hi - lo) <= 24 * (h - lo)
             AND (24 * (h - lo) < (bin + 1) * (hi - lo) OR bin = 23)
       ) AS n
FROM bins
