[
    item.contact_val
    FOR item IN $1.contact_items IF item.contact_type IN ('phone', 'phone_mob') AND item.contact_val <> ''
]
