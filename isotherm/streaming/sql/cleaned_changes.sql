SELECT doc_id, seq, cleaned.* EXCLUDE (doc)
FROM energy_changes JOIN $usable_documents AS cleaned USING (doc)
WHERE TRY(len(json_keys(doc))) > 0
