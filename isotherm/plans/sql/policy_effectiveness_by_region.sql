WITH emissions AS MATERIALIZED $yearly_emissions
SELECT ipcc_region, policy_type, count(*) AS policy_count,
  avg(later.emissions_ton / earlier.emissions_ton - 1) AS mean_change,
  avg((later.emissions_ton < earlier.emissions_ton)::INTEGER) AS share_lower,
  rank() OVER (PARTITION BY ipcc_region ORDER BY round(mean_change, 9))::INTEGER AS type_rank
FROM climate_policies AS policy
JOIN emissions AS earlier ON earlier.country = pays AND earlier.year = policy.year
JOIN emissions AS later ON later.country = pays AND later.year = policy.year::BIGINT + 5
WHERE earlier.emissions_ton > 0
GROUP BY ipcc_region, policy_type
