-- Each letter of a layout is the type of one column: text, timestamp, integer, number or money.
WITH layouts(target_table, layout) AS (
    VALUES ('raw_orders', 'sssttttt'), ('raw_customers', 'sssss'), ('raw_products', 'ssnnnn'),
           ('raw_payments', 'sisim'), ('raw_order_items', 'sisstmm')
), split AS (
    SELECT *,
           if(line_text LIKE '%' || chr(13), line_text[:-2], line_text) AS content,
           [nullif(if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2]), '')
            FOR field IN regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),')] AS fields
    FROM csv_file_lines JOIN layouts USING (target_table)
)
SELECT target_table, file_name, line_id, layout, fields,
       CASE WHEN line_no = 1 OR content = '' THEN 'skipped'
            WHEN NOT regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'rejected'
            WHEN len(fields) <> len(layout) THEN 'rejected'
            WHEN list_bool_and([
                field IS NULL OR CASE layout[position]
                    WHEN 't' THEN try_strptime(field, '%Y-%m-%d %H:%M:%S')::VARCHAR IS NOT DISTINCT FROM field
                    WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL
                    WHEN 'n' THEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
                    WHEN 'm' THEN regexp_full_match(field, '-?0*[0-9]{1,16}([.][0-9]{1,2})?')
                    ELSE true END
                FOR field, position IN fields]) THEN 'loaded'
            ELSE 'rejected' END AS outcome
FROM split
