SELECT parent, field, json_type, count(*) AS doc_count, count(*) FILTER (text = 'N/A') AS na_count
FROM energy_docs JOIN $document_members USING (doc)
GROUP BY ALL
