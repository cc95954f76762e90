SELECT ['both', 'type', 'sector', 'all'][grouping(policy_type, sector) + 1] AS level,
  policy_type, sector, count(*) AS policy_count, count(DISTINCT nullif(pays, '')) AS country_count,
  min(year) AS first_year, avg(bm25_score_first::DOUBLE) AS mean_score
FROM climate_policies
GROUP BY CUBE (policy_type, sector)
