concat_ws(
    ' ', nullif($1.address_1, ''), CASE WHEN trim($1.address_2, ' ') <> '' THEN $1.address_2 END,
    nullif($1.address_suburb, ''), nullif($1.address_city, ''), nullif($1.address_postcode, '')
)
