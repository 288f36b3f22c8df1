-- The body cells of the member and summary pages. This reads only well-formed tables that are not
-- nested, and only the commonest entities.
WITH RECURSIVE answered AS (
    SELECT 'symbol' AS kind, index_id::VARCHAR AS owner, run_date, body
    FROM symbol_pages WHERE http_status < 400
    UNION
    SELECT 'summary', ticker, run_date, body FROM summary_pages WHERE http_status < 400
), visible AS (
    SELECT kind, owner, run_date, regexp_extract_all(
        regexp_replace(
            regexp_replace(body, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
            '(?is)' || array_to_string(
                ['<' || tag || '\b[^>]*display *: *none[^>]*>.*?</' || tag || '>'
                    FOR tag IN ['table', 'tr', 'td', 'th', 'div', 'dl', 'span']], '|'),
            '', 'g'),
        '(?is)<table\b.*?</table>') AS found
    FROM answered
), tables AS (
    SELECT kind, owner, run_date, markup,
        row_number() OVER (ORDER BY kind, owner, run_date, place) AS table_id,
        row_number() OVER (PARTITION BY kind, owner, run_date ORDER BY place) - 1 AS table_no
    FROM (SELECT *, generate_subscripts(found, 1) AS place, unnest(found) AS markup FROM visible)
    WHERE regexp_replace(markup, '<[^>]*>|&nbsp;|[\pZ\t-\r\x85]', '', 'g') <> ''
), table_rows AS (
    SELECT table_id, has_thead, n_in_thead, generate_subscripts(found, 1) AS r,
        regexp_extract_all(unnest(found), '(?is)<t[dh]\b.*?</t[dh]>') AS cells
    FROM (
        SELECT table_id, regexp_extract_all(markup, '(?is)<tr\b.*?</tr>') AS found,
            regexp_matches(markup, '(?i)<thead\b') AS has_thead,
            len(regexp_extract_all(regexp_extract(markup, '(?is)<thead.*?</thead>'), '(?i)<tr\b'))
                AS n_in_thead
        FROM tables
    )
), read_rows AS (
    SELECT table_id, r,
        if(has_thead, r <= n_in_thead,
            bool_and(list_bool_and([cell ILIKE '<th%' FOR cell IN cells]))
                OVER (PARTITION BY table_id ORDER BY r)) AS is_header,
        flatten([
            repeat([{
                'text': trim(regexp_replace(
                    replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&amp;', '&'),
                    '(&nbsp;|[\pZ\t-\r\x85])+', ' ', 'g')),
                'rows': coalesce(
                    try_cast(regexp_extract(cell, '(?i)rowspan=\D?(\d+)', 1) AS INT), 1)
            }], coalesce(try_cast(regexp_extract(cell, '(?i)colspan=\D?(\d+)', 1) AS INT), 1))
            FOR cell IN cells]) AS slots
    FROM table_rows
), grid AS (
    -- Each row takes over the slots that reach down from the row above, and fills in its own.
    SELECT * FROM read_rows WHERE r = 1
    UNION ALL
    SELECT own.table_id, own.r, own.is_header, [
        if(above.slots[c].rows > 1,
            {'text': above.slots[c].text, 'rows': above.slots[c].rows - 1},
            own.slots[c - len([slot FOR slot IN above.slots[:c] IF slot.rows > 1])])
        FOR c IN range(1, 1 + greatest(
            len(above.slots), len(own.slots) + len([s FOR s IN above.slots IF s.rows > 1])))]
    FROM grid above JOIN read_rows own ON own.table_id = above.table_id AND own.r = above.r + 1
), positions AS (
    SELECT table_id, r, is_header, c, coalesce(slots[c].text, '') AS cell_text,
        coalesce(slots[1].text, '') AS row_label
    FROM (SELECT *, max(len(slots)) OVER (PARTITION BY table_id) AS width FROM grid),
        unnest(range(1, width + 1)) AS numbers (c)
), headings AS (
    SELECT table_id, c, coalesce(list(cell_text ORDER BY r) FILTER (is_header), []) AS headers
    FROM positions GROUP BY ALL
)
SELECT kind, owner, run_date, table_no::INT AS table_no, (r - 1 - len(headers))::INT AS row_no,
    (c - 1)::INT AS col_no, headers, row_label, cell_text
FROM positions JOIN headings USING (table_id, c) JOIN tables USING (table_id)
WHERE NOT is_header
