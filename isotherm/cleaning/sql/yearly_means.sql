SELECT region, country,
  CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
  avgtemperature
FROM $means_by_year_text
