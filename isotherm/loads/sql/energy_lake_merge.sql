WITH incoming AS MATERIALIZED (
  SELECT DISTINCT ON (country, year) cleaned.* EXCLUDE (doc)
  FROM energy_docs JOIN $usable_documents AS cleaned USING (doc)
  WHERE country IS NOT NULL AND year IS NOT NULL
  ORDER BY doc_id DESC
)
FROM incoming
UNION ALL
FROM energy_consumptions ANTI JOIN incoming USING (country, year)
