WITH cells AS (
    SELECT column_name, cell, count(*) AS records
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM target_invoices) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    WHERE cell <> '' GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM target_invoices) AS row_count, filled,
    filled / (SELECT nullif(count(*), 0) FROM target_invoices) AS filled_share, distinct_values, repeated_values,
    filled = (SELECT count(*) FROM target_invoices) AND filled > 0 AND repeated_values = 0 AS is_identifier
FROM (
    SELECT column_name, coalesce(sum(records), 0)::BIGINT AS filled, count(cell) AS distinct_values,
        count(*) FILTER (records > 1) AS repeated_values
    FROM (DESCRIBE target_invoices) LEFT JOIN cells USING (column_name) GROUP BY column_name
)
