FROM (
  SELECT origin, doc_id, seq,
    CASE
      WHEN given.doc IS NULL THEN 'missing_doc'
      WHEN cleaned.doc IS NULL THEN 'not_an_object'
      WHEN origin = 'feed' AND regexp_replace(given.doc, '\s', '', 'g') = '{}' THEN 'empty_doc'
      ELSE cleaned.reason
    END AS reason,
    given.doc
  FROM (
    SELECT 'snapshot' AS origin, doc_id, NULL::BIGINT AS seq, doc FROM energy_docs
    UNION
    SELECT 'feed', doc_id, seq, doc FROM energy_changes
  ) AS given
  LEFT JOIN $cleaned_documents AS cleaned ON cleaned.doc = given.doc
)
WHERE reason IS NOT NULL
