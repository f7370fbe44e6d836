WITH jobs AS (
    SELECT job_id, site_address, [trim(part, ' ') FOR part IN string_split(site_address, ',')] AS parts
    FROM @latest_feed
), places AS (
    SELECT 'suburb' AS kind, trim(address_suburb, ' ') AS name FROM job_search_hits
    UNION
    SELECT 'city', trim(address_city, ' ') FROM job_search_hits
), found AS (
    SELECT job_id, kind, name FROM jobs JOIN places ON name <> '' AND contains(site_address, name) WHERE len(parts) = 1
    QUALIFY row_number() OVER (
        PARTITION BY job_id, kind
        ORDER BY length(name) DESC, list_max([
            at_char FOR at_char IN range(1, length(site_address) + 1)
            IF substr(site_address, at_char, length(name)) = name
        ]) DESC
    ) = 1
)
SELECT j.job_id,
    CASE WHEN coalesce(site_address, '') = '' THEN 'N/A' WHEN len(parts) > 1 THEN parts[1] ELSE site_address END
        AS street,
    CASE
        WHEN coalesce(site_address, '') = '' THEN 'N/A'
        WHEN len(parts) > 1 THEN parts[2]
        ELSE coalesce(s.name, 'Unknown')
    END AS suburb,
    CASE
        WHEN coalesce(site_address, '') = '' THEN 'N/A'
        WHEN len(parts) > 2 THEN split_part(parts[3], ' ', 1)
        WHEN len(parts) = 2 THEN parts[2]
        ELSE coalesce(c.name, 'Unknown')
    END AS city
FROM jobs j
LEFT JOIN found s ON s.job_id = j.job_id AND s.kind = 'suburb'
LEFT JOIN found c ON c.job_id = j.job_id AND c.kind = 'city'
