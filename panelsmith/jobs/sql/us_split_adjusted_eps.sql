WITH dated AS (
    SELECT index_id, freq, k.ticker, period_label, arg_min_null(recorded_on, cell_id) AS recorded_on
    FROM stored_cells c
    JOIN stored_key_spellings k ON c.market = k.market AND c.ticker = k.typed_key
    LEFT JOIN cell_dates USING (cell_id)
    WHERE c.market = 'US' AND metric = 'EPS'
    GROUP BY ALL
), counted AS (
    SELECT index_id, freq, ticker, period_label, recorded_on, cell_value AS stored_eps,
        recorded_on IS NOT NULL OR count(split_ratio) = 0 AS is_known,
        count(*) FILTER (effective_date > recorded_on) AS n,
        product(if(effective_date > recorded_on, split_ratio, 1)) AS factor
    FROM stored_panel_load
    JOIN dated USING (index_id, freq, ticker, period_label)
    LEFT JOIN share_splits USING (ticker)
    WHERE market = 'US' AND metric = 'EPS'
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT index_id, freq, ticker, period_label, recorded_on, stored_eps,
    if(is_known, n, NULL) AS n_splits, if(is_known, factor, NULL) AS split_factor,
    stored_eps / split_factor AS adjusted_eps
FROM counted
