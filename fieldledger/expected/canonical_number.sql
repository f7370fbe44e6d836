coalesce(nullif($1.invoice_number, ''), nullif($1.doc_number, ''), CASE WHEN $1.id > 0 THEN $1.id::VARCHAR END)
