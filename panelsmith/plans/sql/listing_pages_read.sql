SELECT index_id, run_date, page_no
FROM listing_anchors JOIN listing_stops USING (index_id, run_date)
WHERE NOT aborted AND page_no >= 1 AND page_no < stop_page
