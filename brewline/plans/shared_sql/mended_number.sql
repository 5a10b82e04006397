CASE WHEN regexp_full_match(fields['$arg'] ->> '$', '-?\d+(\.\d+)?')
     THEN to_json((fields['$arg'] ->> '$')::DOUBLE) ELSE fields['$arg'] END
