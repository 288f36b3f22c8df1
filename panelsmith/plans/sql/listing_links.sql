WITH coded AS (
    SELECT *, [a FOR a IN anchors IF regexp_matches(a, '^[^>]*code=\d{6}')] AS links
    FROM listing_anchors WHERE answered
), links AS (
    SELECT *, generate_subscripts(links, 1) - 1 AS place, unnest(links) AS link FROM coded
)
SELECT index_id, run_date, page_no, place::INT AS position,
    regexp_extract(link, 'code=(\d{6})', 1) AS ticker,
    replace(
        regexp_replace(link, '(&nbsp;|[\pZ\t-\r])*<[^>]*>(&nbsp;|[\pZ\t-\r])*| ', '', 'g')
            .replace('&nbsp;', chr(160)),
        '&amp;', '&') AS company_name
FROM links
