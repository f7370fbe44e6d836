[item.contact_val FOR item IN $1.contact_items IF item.contact_type = 'phone' AND item.contact_val <> '']
