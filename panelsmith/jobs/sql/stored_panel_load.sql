SELECT c.market, index_id, metric, freq, k.ticker, period_label,
    CASE WHEN isfinite(cell_value) THEN cell_value END AS cell_value
FROM stored_cells c JOIN stored_key_spellings k ON c.market = k.market AND c.ticker = k.typed_key
WHERE k.ticker <> '' AND period_label IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.market, index_id, metric, freq, k.ticker, period_label ORDER BY cell_id
) = 1
