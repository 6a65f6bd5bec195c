WITH objects AS (
    SELECT event_type, count(*) OVER (PARTITION BY event_type) AS total,
           CASE WHEN json_valid(properties)
                THEN if(json_type(properties) = 'OBJECT', properties, NULL) END AS object
    FROM raw_events
), pairs AS (
    SELECT event_type, total, unnest(json_keys(object)) AS property_key,
           unnest(json_type(object, '$.*')) AS kind
    FROM objects
)
SELECT event_type, property_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS events, count(*) / max(total) AS share
FROM pairs GROUP BY ALL
