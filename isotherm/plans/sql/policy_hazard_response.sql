WITH addressed AS (
  SELECT ipcc_region, year, policy_index, disaster_type, policy_type, pays
  FROM climate_policies, (SELECT DISTINCT name AS disaster_type FROM disastertype WHERE name <> '')
  WHERE CASE WHEN contains(lower(policy_raw), lower(disaster_type)) THEN regexp_matches(
    lower(policy_raw), '(^|\PL)' || regexp_escape(lower(disaster_type)) || '($|\PL)'
  ) END
),
matched AS (
  SELECT addressed.*, disasterid, deaths, addressed.year::BIGINT - struck.year AS delay
  FROM addressed
  LEFT JOIN $named_disasters AS struck
    ON struck.country = pays AND struck.disaster_type = addressed.disaster_type
    AND abs(addressed.year::BIGINT - struck.year) <= 5
  LEFT JOIN disaster_impact USING (disasterid)
)
SELECT ipcc_region, year, policy_index, disaster_type, policy_type, pays,
  count(disasterid) AS disaster_count, avg(delay) AS avg_delay_years,
  first(disasterid ORDER BY deaths DESC, disasterid) FILTER (deaths >= 0) AS worst_disasterid,
  first(delay::INT ORDER BY deaths DESC, disasterid) FILTER (deaths >= 0) AS worst_delay_years
FROM matched
GROUP BY ALL
