-- Both reports, with the loaded rows standing in for the energy and policy tables.
WITH loaded_energy AS MATERIALIZED $energy_snapshot_then_stream,
loaded_policies AS MATERIALIZED $policy_csv_import
FROM (
  WITH energy_consumptions AS (FROM loaded_energy), climate_policies AS (FROM loaded_policies)
  SELECT 'policy_effect_on_energy' AS report, * FROM $policy_effect_on_energy
  UNION ALL BY NAME
  SELECT 'fossil_vs_disasters' AS report, * FROM $fossil_vs_disasters
)
