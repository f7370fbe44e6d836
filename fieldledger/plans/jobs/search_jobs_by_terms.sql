WITH terms AS (
    SELECT unnest(listed) AS term, generate_subscripts(listed, 1) AS place
    FROM (SELECT [
        'status:completed', 'status:invoiced', 'status:paid', 'status:closed', 'status:won', 'status:done',
        'status:finished', 'invoice', 'completed', 'archived'
    ] AS listed)
)
SELECT job_id, status, list(term ORDER BY place) AS matched_terms, arg_max(term, place) AS last_term
FROM @latest_feed, terms
WHERE if(
    starts_with(term, 'status:'),
    'status:' || lower(status) = term,
    contains(lower(status), term) OR contains(lower(brief_description), term) OR contains(lower(description), term)
)
GROUP BY job_id, status
