CASE WHEN regexp_full_match(
         fields['$arg'] ->> '$', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
     AND NOT starts_with(fields['$arg'] ->> '$', '0000')
     THEN try_cast(fields['$arg'] ->> '$' AS TIMESTAMP) END
