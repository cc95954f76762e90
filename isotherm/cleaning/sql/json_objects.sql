-- The different document texts, of snapshot and feed, that are JSON objects.
SELECT doc
FROM (SELECT doc FROM energy_docs UNION SELECT doc FROM energy_changes)
WHERE TRY(json_type(doc)) = 'OBJECT'
