SELECT seq, doc_id, (row_number() OVER history)::INTEGER AS version,
  lead(seq) OVER history AS next_seq, deleted IS TRUE AS is_deletion,
  next_seq IS NULL AND NOT is_deletion AS is_current, country, year, gas_emissions_ton
FROM (SELECT DISTINCT * FROM energy_changes) LEFT JOIN $usable_documents USING (doc)
WINDOW history AS (PARTITION BY doc_id ORDER BY seq)
