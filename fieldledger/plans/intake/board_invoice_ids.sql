SELECT regexp_extract(fullkey, '\.sections\.to_invoice\.params\.(works_order|customer_invoice)_ids\[\d+\]$', 1) AS kind,
    id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM @board_nodes WHERE id IS NOT NULL AND kind <> '' GROUP BY kind, id
