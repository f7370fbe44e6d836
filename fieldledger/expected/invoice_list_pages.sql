SELECT *,
    CASE
        WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]')
        WHEN json_type(doc, '$.invoices') = 'ARRAY' THEN json_extract(doc, '$.invoices[*]')
        WHEN json_type(doc, '$.value') = 'ARRAY' THEN json_extract(doc, '$.value[*]')
    END AS invoices
FROM @json_responses
WHERE endpoint IN ('customer_invoices', 'financials_invoices', 'finance_invoices')
