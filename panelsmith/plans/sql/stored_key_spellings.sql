SELECT market, typed_key, n_cells,
    CASE WHEN market = 'US' THEN upper(t)
        WHEN market = 'KR' AND regexp_full_match(t, '\d{1,5}') THEN lpad(t, 6, '0')
        ELSE t END AS ticker
FROM (
    SELECT market, ticker AS typed_key, count(*) AS n_cells,
        regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM stored_cells GROUP BY ALL
)
