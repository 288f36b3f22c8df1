SELECT market, index_id, run_date, m.ticker, d.ticker AS stored_key, count(*) AS n_values
FROM departed_history_archive d JOIN latest_run_members m USING (market, index_id, run_date)
WHERE market = 'US' AND m.ticker = replace(d.ticker, '.', '-')
GROUP BY ALL
