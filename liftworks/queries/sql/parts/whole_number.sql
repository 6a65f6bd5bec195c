-- The JSON "value" if it is a number without a fraction.
if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(value AS DOUBLE) % 1 = 0,
   TRY_CAST(value::VARCHAR AS BIGINT), NULL)
