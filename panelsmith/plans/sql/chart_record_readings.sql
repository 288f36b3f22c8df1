-- Every record of the answered chart pages, with an unreadable date or close as null.
WITH records AS (
    SELECT ticker, run_date, generate_subscripts(found, 1) - 1 AS place,
        string_split(unnest(found), '|') AS fields
    FROM (
        SELECT DISTINCT ticker, run_date,
            regexp_extract_all(body, 'data="(\d{8}\|[^"]+)"', 1) AS found
        FROM chart_pages WHERE http_status < 400
    )
), stripped AS (
    SELECT *, regexp_replace(fields[5], '[,%]', '', 'g') AS bare,
        regexp_replace(bare, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM records
)
SELECT ticker, run_date, place::INT AS position, len(fields) < 5 AS is_short,
    CASE WHEN fields[1][:4] <> '0000'
        THEN try_strptime(fields[1], '%Y%m%d')::DATE END AS trade_date,
    CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END AS close_px
FROM stripped
