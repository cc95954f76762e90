SELECT * EXCLUDE (doc_id, seq) FROM $cleaned_changes
