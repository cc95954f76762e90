-- The map gives the continent of each region, as the policy file spells it.
SELECT
  coalesce(
    MAP {
      'Africa': 'Africa',
      'Asia-Pacific Developed': 'Asia',
      'Eastern Asia': 'Asia',
      'Middle East': 'Asia',
      'South-East Asia and developing Pacific': 'Asia',
      'Southern Asia': 'Asia',
      'Eurasia': 'Europe',
      'Europe': 'Europe',
      'North America': 'North America',
      'Latin America and Caribbean': 'South America'
    }[ipcc_region],
    'Other'
  ) AS continent,
  year, count(*) AS policy_count
FROM climate_policies
GROUP BY ALL
