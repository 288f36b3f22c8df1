WITH titles AS (
    SELECT ticker, run_date,
        regexp_replace(coalesce(body, ''), '(?s)<!--.*?-->', '', 'g')
            .regexp_extract('(?is)<title\b[^>]*>(.*?)</title>', 1)
            .replace('&#58;', ':').replace('&nbsp;', chr(160)).replace('&amp;', '&')
            .split_part(':', 1) AS t
    FROM profile_pages WHERE http_status < 400
)
SELECT DISTINCT ticker, run_date,
    regexp_replace(t, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS company_name
FROM titles
