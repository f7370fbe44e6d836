concat_ws(' ', nullif($1.first_name, ''), nullif($1.last_name, ''))
