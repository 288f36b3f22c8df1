SELECT DISTINCT index_id, if(regexp_full_match(t, '\d{1,5}'), lpad(t, 6, '0'), t) AS ticker
FROM (
    SELECT index_id, regexp_replace(code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM code_cache
)
WHERE t <> ''
