SELECT * FROM (VALUES ('default', CAST(NULL AS VARCHAR)), ('market', NULL), ('market', 'trades')) AS t(schema_name, table_name)
