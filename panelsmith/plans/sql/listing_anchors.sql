-- The links of each listing page. This reads only well-formed cells.
SELECT index_id, run_date, page_no, coalesce(http_status < 400, false) AS answered,
    coalesce(flatten([
        regexp_extract_all(cell, '(?is)<a\b.*?</a>')
        FOR cell IN regexp_extract_all(
            regexp_replace(body, '(?s)<!--.*?-->', '', 'g'),
            '(?s)(?i:<td\b[^>]*\bclass)=["'']?([\w -]* )?ctg[ "''>].*?(?i:</td>)')
    ]), []) AS anchors
FROM (SELECT DISTINCT * FROM listing_pages)
