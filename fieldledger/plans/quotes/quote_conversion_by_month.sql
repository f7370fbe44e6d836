WITH quotes AS (
    SELECT DISTINCT job_id, q.total,
        date_trunc('month', timezone('Pacific/Auckland', timezone('UTC', @instant(quote_published_at))))::DATE AS month,
        CASE
            WHEN lower(trim(status, ' ')) = 'quote rejected' THEN 'rejected'
            WHEN coalesce(lower(trim(status, ' ')), '') IN ('', 'to price', 'quote sent') THEN 'undecided'
            ELSE 'accepted'
        END AS answer
    FROM job_cards c LEFT JOIN quote_totals q USING (quote_id) LEFT JOIN @latest_feed USING (job_id)
    WHERE quote_id IS NOT NULL
)
SELECT month, count(*) AS quotes, count(*) FILTER (answer = 'accepted') AS accepted,
    count(*) FILTER (answer = 'rejected') AS rejected, count(*) FILTER (answer = 'undecided') AS undecided,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS quoted_value,
    coalesce(sum(total) FILTER (answer = 'accepted'), 0)::DECIMAL(28, 2) AS accepted_value,
    accepted / nullif(accepted + rejected, 0) AS acceptance_rate
FROM quotes WHERE month IS NOT NULL GROUP BY month
