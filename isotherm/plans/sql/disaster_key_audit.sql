WITH used AS (
  SELECT column_name, id
  FROM disaster UNPIVOT INCLUDE NULLS (
    id FOR column_name
    IN (countryid, regionid, disastersubgroupid, disastertypeid, disastersubtypeid)
  )
),
listed (column_name, id) AS (
  SELECT 'countryid', countryid FROM country
  UNION ALL SELECT 'regionid', regionid FROM disasterregion
  UNION ALL SELECT 'disastersubgroupid', disastersubgroupid FROM disastersubgroup
  UNION ALL SELECT 'disastertypeid', disastertypeid FROM disastertype
  UNION ALL SELECT 'disastersubtypeid', disastersubtypeid FROM disastersubtype
),
found AS (FROM used SEMI JOIN listed USING (column_name, id)),
orphans AS (FROM used ANTI JOIN listed USING (column_name, id) WHERE id IS NOT NULL),
unused AS (FROM listed ANTI JOIN used USING (column_name, id))
SELECT audited AS column_name,
  (SELECT count(*) FROM used WHERE column_name = audited AND id IS NULL) AS null_count,
  (SELECT count(*) FROM found WHERE column_name = audited) AS found_count,
  (SELECT count(*) FROM orphans WHERE column_name = audited) AS orphan_count,
  (SELECT count(DISTINCT id) FROM orphans WHERE column_name = audited) AS orphan_ids,
  (SELECT count(*) FROM unused WHERE column_name = audited) AS unused_ids
FROM unnest(['countryid', 'regionid', 'disastersubgroupid', 'disastertypeid', 'disastersubtypeid'])
  AS id_columns (audited)
