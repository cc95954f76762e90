-- The four views, with the snapshot's rows added to the energy table.
WITH grown_energy AS MATERIALIZED (FROM energy_consumptions UNION ALL BY NAME $energy_snapshot_load)
FROM (
  WITH energy_consumptions AS (FROM grown_energy)
  SELECT 'temperature_h_ext_harm' AS view_name, * FROM $temperature_harmonised
  UNION ALL BY NAME
  SELECT 'vw_disaster_details' AS view_name, * FROM $disaster_details
  UNION ALL BY NAME
  SELECT 'v_energy_variation_catastrophe' AS view_name, * FROM $fossil_vs_disasters
  UNION ALL BY NAME
  SELECT 'vw_policy_effect_on_energy' AS view_name, * FROM $policy_effect_on_energy
)
