-- Each disaster with its names and which of them were found. The map gives a region's continent.
SELECT *,
  coalesce(
    MAP {
      'Caribbean': 'North America',
      'Central America': 'North America',
      'Northern America': 'North America',
      'Eastern Asia': 'Asia',
      'South-Eastern Asia': 'Asia',
      'Southern Asia': 'Asia',
      'Western Africa': 'Africa',
      'Western Europe': 'Europe'
    }[region_name],
    'Other'
  ) AS continent
FROM disaster
NATURAL LEFT JOIN (SELECT countryid, name AS country, true AS has_country FROM country)
NATURAL LEFT JOIN (SELECT regionid, name AS region_name, true AS has_region FROM disasterregion)
NATURAL LEFT JOIN (
  SELECT disastersubgroupid, name AS disaster_subgroup, true AS has_subgroup FROM disastersubgroup
)
NATURAL LEFT JOIN (SELECT disastertypeid, name AS disaster_type, true AS has_type FROM disastertype)
NATURAL LEFT JOIN (
  SELECT disastersubtypeid, name AS disaster_subtype, true AS has_subtype FROM disastersubtype
)
