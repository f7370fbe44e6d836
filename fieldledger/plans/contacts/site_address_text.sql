SELECT job_id,
    CASE WHEN site IS NOT NULL THEN 'object' WHEN line <> '' THEN 'text' ELSE 'none' END AS form,
    if(site IS NOT NULL, @long_line(site), line) AS full_address,
    if(site IS NOT NULL, @short_line(site), line) AS short_address,
    CASE
        WHEN site IS NOT NULL THEN coalesce(site.address_suburb, '')
        WHEN len(parts) >= 3 THEN trim(parts[2], ' ')
        ELSE ''
    END AS suburb,
    CASE
        WHEN site IS NOT NULL THEN coalesce(site.address_city, '')
        WHEN len(parts) >= 3 THEN split_part(trim(parts[3], ' '), ' ', 1)
        ELSE ''
    END AS city
FROM (
    SELECT job_id, job.site_address AS site, coalesce(job.site_address_text, '') AS line,
        string_split(line, ',') AS parts
    FROM @latest_documents
)
