-- The keys of each document, two levels deep; of a repeated key the last value counts.
WITH objects AS MATERIALIZED $json_objects,
top_level AS MATERIALIZED (
  SELECT doc, NULL::VARCHAR AS parent, member.key AS field, member.value, member.type
  FROM objects, json_each(doc) AS member
  QUALIFY member.id = max(member.id) OVER (PARTITION BY doc, member.key)
),
nested AS (
  SELECT doc, outer_member.field AS parent, member.key AS field, member.value, member.type
  FROM (FROM top_level WHERE type = 'OBJECT') AS outer_member,
    json_each(outer_member.value) AS member
  QUALIFY member.id = max(member.id) OVER (PARTITION BY doc, outer_member.field, member.key)
)
SELECT doc, parent, field, value ->> '$' AS text,
  CASE
    WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN type = 'VARCHAR' THEN 'string'
    ELSE lower(type)
  END AS json_type
FROM (FROM top_level UNION ALL FROM nested)
