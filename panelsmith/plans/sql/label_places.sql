-- The place of every period label in period order.
WITH labels AS (
    SELECT period_label FROM stored_panel_load UNION SELECT period_label FROM fresh_panel_cells
), stripped AS (
    SELECT *, regexp_replace(period_label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t,
        regexp_extract(t, '^(\d{4})(?:Q([1-4]))?$', ['y', 'q']) AS parts
    FROM labels
)
SELECT period_label, row_number() OVER (
    ORDER BY try_cast(parts.y AS INT) NULLS LAST, try_cast(parts.q AS INT) NULLS FIRST,
        t, period_label
) AS place
FROM stripped
