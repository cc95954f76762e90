SELECT DISTINCT ON (ipcc_region, year, policy_index) *
FROM (
  FROM climate_policies
  UNION ALL BY NAME
  SELECT * EXCLUDE (reason) FROM $parsed_policy_records WHERE reason IS NULL
)
ORDER BY record_id DESC NULLS LAST
