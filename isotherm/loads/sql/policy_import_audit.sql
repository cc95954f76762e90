SELECT record_id,
  CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN record_id < max(record_id) OVER (PARTITION BY reason, ipcc_region, year, policy_index)
    THEN 'superseded'
    WHEN is_stored THEN 'updated'
    ELSE 'inserted'
  END AS outcome,
  if(reason IS NULL, ipcc_region, NULL) AS ipcc_region,
  if(reason IS NULL, year, NULL) AS year,
  if(reason IS NULL, policy_index, NULL) AS policy_index
FROM $parsed_policy_records
NATURAL LEFT JOIN (SELECT ipcc_region, year, policy_index, true AS is_stored FROM climate_policies)
