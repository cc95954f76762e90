SELECT disaster_type, policy_type, avg(policy.year::BIGINT - event.year) AS avg_delay_years
FROM $named_disasters AS event JOIN climate_policies AS policy ON pays = country
WHERE has_type AND policy.year::BIGINT - event.year BETWEEN -5 AND 5
GROUP BY ALL
