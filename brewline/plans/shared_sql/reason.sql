CASE WHEN coalesce(regexp_full_match(payload, '[ \t\r\n]*'), true) THEN 'empty'
     WHEN NOT is_object THEN 'not_object'
     WHEN bad_field IS NOT NULL THEN 'bad_field' END
