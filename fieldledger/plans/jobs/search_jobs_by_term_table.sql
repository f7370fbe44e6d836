WITH terms AS (
    SELECT DISTINCT lower(unnest([job_type_name, job_status_name, brief_description, site_visit_title])) AS term
    FROM job_search_hits
)
SELECT job_id, term
FROM @latest_feed JOIN terms ON trim(term, ' ') <> '' AND if(
    starts_with(term, 'status:'),
    term = 'status:' || lower(status),
    contains(lower(status), term) OR contains(lower(brief_description), term) OR contains(lower(description), term)
)
