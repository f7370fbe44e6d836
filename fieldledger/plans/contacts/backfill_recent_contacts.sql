WITH offers AS MATERIALIZED @poll_candidates
SELECT * FROM @backfilled WHERE job_number IN (SELECT job_number FROM offers WHERE chosen)
