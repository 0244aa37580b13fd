-- The top-level fields of the JSON objects in `messages`, each read as every type that it fits.
SELECT message_id, name, kind,
       CASE WHEN kind = 'VARCHAR' THEN text END AS string,
       TRY_CAST(round(number, 2) AS DECIMAL(10, 2)) AS money,
       CASE WHEN number = floor(number) AND number >= 0
            THEN TRY_CAST(number AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN date_trunc('millisecond', TRY_CAST(text AS TIMESTAMPTZ)) END AS moment
FROM (
    SELECT message_id, name, json_type(object -> name) AS kind, object ->> name AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(text AS DECIMAL(38, 12)) END AS number
    FROM (
        SELECT message_id, CASE WHEN json_valid(value) THEN value END::JSON AS object,
               unnest(json_keys(object)) AS name
        FROM messages))
