WITH approved AS (
    SELECT DISTINCT *, regexp_replace(ticker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM cell_corrections WHERE review_status = 'approved'
), targeted AS (
    SELECT * REPLACE (
        CASE WHEN market = 'US' THEN upper(t)
            WHEN market = 'KR' AND regexp_full_match(t, '\d{1,5}') THEN lpad(t, 6, '0')
            ELSE t END AS ticker
    )
    FROM approved
)
SELECT market, index_id, metric, freq, ticker, period_label, s.cell_value AS stored_value,
    CASE WHEN correction_id IS NULL THEN s.cell_value WHEN isfinite(new_value) THEN new_value END
        AS cell_value,
    correction_id, count(*) OVER cell - 1 AS n_superseded
FROM stored_panel_load s
LEFT JOIN targeted USING (market, index_id, metric, freq, ticker, period_label)
WINDOW cell AS (PARTITION BY market, index_id, metric, freq, ticker, period_label)
QUALIFY correction_id IS NOT DISTINCT FROM max(correction_id) OVER cell
