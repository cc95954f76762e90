SELECT * REPLACE (unnest((SELECT list(name) FROM disastersubgroup)) AS disaster_subgroup)
FROM $named_disasters
WHERE has_country AND has_region AND has_type AND has_subtype AND disastersubgroupid IS NOT NULL
