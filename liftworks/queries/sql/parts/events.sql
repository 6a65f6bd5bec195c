-- The event log with its conventional properties as columns.
SELECT * EXCLUDE (object, amount_text),
       CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(amount_text AS DOUBLE))
            THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
FROM (
    SELECT *,
           object ->> 'page' AS page, object ->> 'target' AS target, object ->> 'source' AS source,
           object ->> 'plan' AS plan, object ->> 'amount' AS amount_text,
           object ->> 'experiment_id' AS experiment_id, object ->> 'variant' AS variant,
           make_timestamp(epoch_us(event_ts))::DATE AS event_date
    FROM (SELECT *, CASE WHEN json_valid(properties) THEN properties END AS object FROM raw_events)
)
