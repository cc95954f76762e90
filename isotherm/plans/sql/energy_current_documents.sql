WITH usable AS MATERIALIZED $usable_documents,
versions AS (
  SELECT doc_id, rev, NULL::BIGINT AS seq, false AS deleted, doc FROM energy_docs
  UNION
  SELECT doc_id, rev, seq, deleted IS TRUE, doc FROM energy_changes
  WHERE coalesce(seq > (SELECT max(update_seq) FROM energy_docs), true)
),
deciding AS (
  SELECT DISTINCT ON (doc_id) * FROM versions
  WHERE deleted OR doc IN (SELECT doc FROM usable)
  ORDER BY seq DESC NULLS LAST
)
SELECT * EXCLUDE (doc, deleted)
FROM deciding JOIN usable USING (doc)
WHERE NOT deleted AND NOT starts_with(doc_id, '_design/')
