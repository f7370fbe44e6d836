SELECT record_id, job_number, customer_name, site_contact_name, site_address,
    if(outcome = 'failed', 'waiting', outcome) AS outcome
FROM @backfilled
