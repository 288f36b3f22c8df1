SELECT m.market, m.index_id, m.ticker,
    min(m.run_date) AS valid_from, d.run_date AS valid_to, count(*) AS n_runs
FROM run_members m
ASOF LEFT JOIN (FROM membership_changes WHERE movement = 'departed') d
    ON m.market = d.market AND m.index_id = d.index_id AND m.ticker = d.ticker
        AND m.run_date < d.run_date
GROUP BY ALL
