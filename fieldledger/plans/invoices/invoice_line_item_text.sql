SELECT DISTINCT row_id,
    nullif(concat_ws(chr(10) || chr(10), nullif(description, ''), nullif(array_to_string([
        coalesce(nullif(item.description, ''), 'Item')
        || ': ' || rtrim(rtrim(coalesce(nullif(item.quantity, 0), 1)::VARCHAR, '0'), '.')
        || ' × $' || rtrim(rtrim(coalesce(item.unit_price, 0)::VARCHAR, '0'), '.')
        FOR item IN line_items
    ], chr(10)), '')), '') AS note,
    coalesce(len(line_items), 0)::INT AS line_count
FROM invoice_feed
