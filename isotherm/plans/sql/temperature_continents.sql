-- The regions of the temperature files that the other sources name differently.
FROM (
  VALUES
    ('Australia/South Pacific', 'Oceania'),
    ('Middle East', 'Asia'),
    ('South/Central America & Carribean', 'South America')
) AS renamed (region, continent)
