WITH entries AS (
    SELECT line_id, generate_subscripts(cells, 1) - 1 AS cell_no, unnest(cells) AS cell
    FROM (SELECT DISTINCT line_id, cells FROM statement_lines)
), stripped AS (
    SELECT *,
        regexp_replace(cell.heading, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS h,
        regexp_replace(cell.raw_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM entries
)
SELECT line_id, cell_no::INTEGER AS cell_no, cell.heading AS heading,
    CASE WHEN regexp_full_match(h, '\d{4}-\d\d-\d\d( 00:00:00)?') AND h[:4] <> '0000'
        THEN try_cast(h[:10] AS DATE) END AS period_end,
    cell.raw_value AS raw_value,
    CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END AS amount
FROM stripped
