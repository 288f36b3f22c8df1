WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY market, index_id) AS size FROM current_members
)
SELECT market, a.index_id AS index_a, b.index_id AS index_b, count(*) AS n_shared,
    a.size + b.size - count(*) AS n_either, n_shared / n_either AS overlap
FROM sized a JOIN sized b USING (market, ticker)
WHERE a.index_id < b.index_id
GROUP BY market, a.index_id, b.index_id, a.size, b.size
HAVING 2 * n_shared >= n_either
