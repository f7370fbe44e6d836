SELECT count(*) AS job_count, count(nullif(date_last_modified, '')) AS dated_count,
    count(modified) AS readable_count, max(modified) AS newest_modified,
    dated_count / nullif(job_count, 0) AS dated_share, dated_count * 10 < job_count AS too_few_dates
FROM (SELECT *, @instant(date_last_modified) AS modified FROM @latest_feed)
