WITH emissions AS MATERIALIZED $yearly_emissions
SELECT ipcc_region, policy.year, policy_index, policy_type, pays,
  baseline.emissions_ton AS baseline_ton, min(later.year - policy.year) AS delay_years,
  arg_min(baseline.emissions_ton - later.emissions_ton, later.year) AS drop_ton
FROM climate_policies AS policy
LEFT JOIN emissions AS baseline ON baseline.country = pays AND baseline.year = policy.year
LEFT JOIN emissions AS later
  ON later.country = pays AND later.year::BIGINT - policy.year BETWEEN 1 AND 5
  AND later.emissions_ton < baseline.emissions_ton
GROUP BY ALL
