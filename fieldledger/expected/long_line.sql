concat_ws(
    ', ', nullif($1.address_1, ''), nullif($1.address_2, ''), nullif($1.address_suburb, ''),
    nullif($1.address_city, ''), nullif($1.address_region, ''), nullif($1.address_country, ''),
    nullif($1.address_postcode, '')
)
