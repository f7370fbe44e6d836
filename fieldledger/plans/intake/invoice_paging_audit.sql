WITH RECURSIVE responses AS @invoice_list_pages, kept AS (
    SELECT endpoint, crawl_id, page_no, len(invoices) AS size, CASE endpoint
        WHEN 'financials_invoices' THEN page_no * 20 >= coalesce(try_cast(doc ->> 'recordsTotal' AS BIGINT), 0)
        WHEN 'finance_invoices'
            THEN concat(doc ->> 'next_page_url', doc ->> '$.links.next', doc ->> '$.meta.next_page') = ''
        ELSE false
    END AS is_final
    FROM responses WHERE invoices IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, crawl_id, page_no ORDER BY fetched_at DESC, row_id DESC) = 1
), asked AS (
    SELECT DISTINCT endpoint, crawl_id, 1 AS page_no FROM responses
    UNION ALL
    SELECT endpoint, crawl_id, page_no + 1 FROM asked JOIN kept USING (endpoint, crawl_id, page_no)
    WHERE size > 0 AND NOT is_final
), stops AS (
    SELECT endpoint, crawl_id, max(page_no) AS stop FROM asked GROUP BY ALL
)
SELECT endpoint, crawl_id, count(*) FILTER (page_no BETWEEN 1 AND stop AND size > 0) AS pages_read,
    coalesce(sum(size) FILTER (page_no BETWEEN 1 AND stop), 0)::BIGINT AS invoices_read,
    coalesce(sum(size) FILTER (page_no > stop), 0)::BIGINT AS invoices_unread,
    CASE sign(max(size) FILTER (page_no = stop)) WHEN 1 THEN 'last_page' WHEN 0 THEN 'empty_page' ELSE 'missing_page' END
        AS stop_reason
FROM stops LEFT JOIN kept USING (endpoint, crawl_id) GROUP BY endpoint, crawl_id
