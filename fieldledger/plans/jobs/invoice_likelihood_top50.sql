WITH scored AS (
    SELECT job_id, fetched_at, row_id, count(*) OVER () AS jobs,
        if(status ILIKE '%invoice%', 10, 0) + if(status ILIKE '%paid%', 8, 0)
        + if(status ILIKE '%complete%', 6, 0) + if(status ILIKE '%active%', 3, 0)
        + if(job_type_name ILIKE '%service%', 5, 0) + if(job_type_name ILIKE '%repair%', 5, 0)
        + if(job_type_name ILIKE '%maintenance%', 4, 0) + if(job_type_name ILIKE '%quote%', 0, 2)
        + 3 * len([
            word FOR word IN ['invoice', 'payment', 'paid', 'complete', 'bill']
            IF contains(lower(brief_description), word)
        ])
        + if(@instant(created_at) > TIMESTAMP '2025-06-01', 2, 0) AS score
    FROM @latest_feed
)
SELECT job_id, (row_number() OVER (ORDER BY if(jobs > 20, score, 0) DESC, fetched_at, row_id))::INT AS rank,
    score::INT AS score
FROM scored QUALIFY rank <= 50
