SELECT doc_id, NULL::BIGINT AS seq, cleaned.* EXCLUDE (doc)
FROM energy_docs JOIN $usable_documents AS cleaned USING (doc)
UNION
FROM $cleaned_changes WHERE coalesce(seq > (SELECT max(update_seq) FROM energy_docs), true)
