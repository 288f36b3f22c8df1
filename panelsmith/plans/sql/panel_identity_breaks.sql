SELECT market, index_id, freq, ticker, period_label,
    r.cell_value AS roe, e.cell_value AS per, b.cell_value AS pbr,
    per * (roe / if(market = 'KR', 100, 1)) * if(market = 'US' AND freq = 'Quarterly', 4, 1)
        AS implied_pbr,
    pbr / nullif(implied_pbr, 0) AS mismatch
FROM stored_panel_load r
JOIN stored_panel_load e USING (market, index_id, freq, ticker, period_label)
JOIN stored_panel_load b USING (market, index_id, freq, ticker, period_label)
WHERE r.metric = 'ROE' AND e.metric = 'PER' AND b.metric = 'PBR'
    AND (mismatch < 0.1::DOUBLE OR mismatch > 10 OR implied_pbr = 0 AND pbr <> 0)
