SELECT pays, sector,
  row_number() OVER (
    PARTITION BY pays, sector ORDER BY bm25_score_first DESC, year DESC, policy_index, ipcc_region
  )::INTEGER AS position,
  ipcc_region, year, policy_index, bm25_score_first, policy_type, policy_raw
FROM climate_policies
WHERE NOT isnan(bm25_score_first)
QUALIFY position <= 3
