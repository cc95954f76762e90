SELECT (3 - bit_count(grouping(disaster_subgroup, disaster_type, disaster_subtype)))::INTEGER
    AS depth,
  decade, disaster_subgroup, disaster_type, disaster_subtype, count(*) AS disaster_count,
  count(DISTINCT countryid) AS country_count
FROM (SELECT *, TRY_CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM $named_disasters)
GROUP BY decade, ROLLUP (disaster_subgroup, disaster_type, disaster_subtype)
