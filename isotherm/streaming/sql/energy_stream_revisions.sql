SELECT seq, doc_id, country, year, lag(seq) OVER versions AS previous_seq,
  lag(gas_emissions_ton) OVER versions AS previous_ton, gas_emissions_ton AS current_ton
FROM $energy_document_history
WHERE NOT is_deletion AND gas_emissions_ton IS NOT NULL
WINDOW versions AS (PARTITION BY doc_id ORDER BY seq)
QUALIFY abs(current_ton - previous_ton) > 0.05 * abs(previous_ton)
