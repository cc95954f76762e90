SELECT cleaned.* EXCLUDE (doc) FROM energy_docs JOIN $usable_documents AS cleaned USING (doc)
