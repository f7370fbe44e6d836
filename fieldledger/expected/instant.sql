-- A time text as a UTC timestamp. Auckland is at most 13 hours ahead, so the offset in force at
-- the wall time minus 13 hours is the one before any clock change at that wall time.
CASE
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d)')
        THEN timezone('UTC', try_cast($1 AS TIMESTAMPTZ))
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast($1 AS TIMESTAMP) - (
            timezone('Pacific/Auckland', timezone('UTC', try_cast($1 AS TIMESTAMP) - INTERVAL 13 HOUR))
            - (try_cast($1 AS TIMESTAMP) - INTERVAL 13 HOUR)
        )
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN try_cast($1 AS TIMESTAMP)
END
