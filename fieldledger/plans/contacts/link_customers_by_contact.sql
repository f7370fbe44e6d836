WITH RECURSIVE items AS (
    SELECT customer_id, unnest(contact.contact_items) AS item
    FROM (
        SELECT job.customer_id, unnest([
            job.main_contact, job.billing_contact, job.customer.main_contact, job.customer.billing_contact
        ]) AS contact
        FROM @all_documents WHERE job.customer_id IS NOT NULL
    )
), channels AS (
    SELECT customer_id, lower(trim(item.contact_val, ' ')) AS channel FROM items
    WHERE item.contact_type = 'email' AND contains(item.contact_val, '@')
    UNION
    SELECT customer_id, regexp_replace(item.contact_val, '[^0-9]', '', 'g') AS digits FROM items
    WHERE item.contact_type IN ('phone', 'phone_mob') AND length(digits) >= 7
), links AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY channel) AS other FROM channels
), both_ways AS (
    SELECT customer_id AS one, other FROM links UNION SELECT other, customer_id FROM links
), reach(customer_id, source) AS (
    SELECT DISTINCT job.customer_id, job.customer_id FROM @all_documents WHERE job.customer_id IS NOT NULL
    UNION
    SELECT other, source FROM reach JOIN both_ways ON one = customer_id WHERE source < other
)
SELECT *, count(*) OVER (PARTITION BY master_customer_id) AS group_size
FROM (SELECT customer_id, min(source) AS master_customer_id FROM reach GROUP BY customer_id)
