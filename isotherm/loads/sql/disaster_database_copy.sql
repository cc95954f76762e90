SELECT 'disaster' AS table_name, disasterid AS row_id, eventname AS name,
  * EXCLUDE (disasterid, eventname)
FROM disaster
UNION ALL BY NAME
FROM (
  SELECT 'country', * FROM country
  UNION ALL SELECT 'disasterregion', * FROM disasterregion
  UNION ALL SELECT 'disastersubgroup', * FROM disastersubgroup
  UNION ALL SELECT 'disastertype', * FROM disastertype
  UNION ALL SELECT 'disastersubtype', * FROM disastersubtype
) AS lookups (table_name, row_id, name)
