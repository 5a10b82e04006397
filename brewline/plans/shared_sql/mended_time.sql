to_json(regexp_replace(regexp_replace(fields['$arg'] ->> '$', 'Z$', ''), '^(.{10})T', '\1 '))
