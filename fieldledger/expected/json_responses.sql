SELECT row_id, timezone('UTC', fetched_at) AS fetched_at, endpoint, team_id, crawl_id, page_no,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM api_responses
