-- The page at which each KR run's walk stops, and whether that aborts the run.
SELECT index_id, run_date, coalesce(min(page_no) FILTER (stops), 21) AS stop_page,
    coalesce(NOT arg_min(answered, page_no) FILTER (stops), false) AS aborted
FROM (
    SELECT *, page_no BETWEEN 1 AND 20 AND (NOT answered OR len(anchors) = 0) AS stops
    FROM listing_anchors
)
GROUP BY ALL
