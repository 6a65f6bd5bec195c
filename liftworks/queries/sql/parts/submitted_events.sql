-- Every submitted event with its typed fields and the names of those that fail.
WITH elements AS (
    SELECT request_id, received_at, endpoint, json_array_length(list) AS event_count,
           unnest(range(json_array_length(list)::BIGINT))::INTEGER AS event_index,
           unnest(json_extract(list, '$[*]')) AS e
    FROM (${parts/requests})
), fields AS (
    SELECT *, e ->> 'event_id' AS sent_event_id, e ->> 'event_type' AS event_type,
           regexp_replace(e ->> 'user_id',
                          '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS user_id,
           coalesce(e ->> 'properties', '{}') AS properties,
           regexp_extract(
               e ->> 'timestamp',
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'clock', 'second', 'sign', 'hours', 'minutes']) AS iso,
           TRY_CAST(e ->> 'timestamp' AS DECIMAL(28, 9)) AS number
    FROM elements
), timed AS (
    SELECT *,
           CASE WHEN json_type(e, '$.timestamp') IS NULL THEN epoch_us(received_at)
                WHEN json_type(e, '$.timestamp') = 'VARCHAR' THEN
                    epoch_us(TRY_CAST(iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00')
                                      || coalesce(nullif(iso.second, ''), ':00') AS TIMESTAMP))
                    - coalesce(TRY_CAST(iso.sign || iso.hours AS BIGINT) * 60
                               + TRY_CAST(iso.sign || iso.minutes AS BIGINT), 0) * 60000000
                ELSE TRY_CAST(number * if(number > 2e10, 1000, 1000000) AS BIGINT) END AS micros
    FROM fields
)
SELECT request_id, received_at, endpoint, event_count, event_index, sent_event_id, user_id,
       event_type, make_timestamptz(micros) AS event_ts, properties,
       CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_object' ELSE concat_ws(',',
           if(coalesce(json_type(e, '$.event_id'), 'VARCHAR') = 'VARCHAR', NULL, 'event_id'),
           if(json_type(e, '$.user_id') = 'VARCHAR' AND user_id != '', NULL, 'user_id'),
           if(event_type IN (${parts/event_types}), NULL, 'event_type'),
           if(micros <= epoch_us(received_at), NULL, 'timestamp'),
           if(coalesce(json_type(e, '$.properties'), 'OBJECT') = 'OBJECT', NULL, 'properties'))
       END AS errors
FROM timed
