WITH means AS MATERIALIZED $yearly_means
SELECT later.region, later.year,
  any_value(later.avgtemperature - earlier.avgtemperature) AS temp_increase, eventname,
  disaster_subgroup AS subgroup, disaster_type AS type, disaster_subtype AS subtype,
  count(disasterid) AS disaster_count
FROM means AS later
LEFT JOIN (SELECT regionid, name AS region FROM disasterregion) USING (region)
LEFT JOIN $named_disasters USING (regionid, year)
LEFT JOIN means AS earlier
  ON earlier.region = later.region AND later.year::BIGINT - earlier.year = 1
GROUP BY 1, 2, 4, 5, 6, 7, round(later.avgtemperature, 9), round(earlier.avgtemperature, 9)
