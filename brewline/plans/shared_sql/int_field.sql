CASE WHEN json_type(fields['$arg']) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN try_cast(trunc(try_cast(fields['$arg'] ->> '$' AS DOUBLE)) AS INTEGER) END
