SELECT disaster_type, min(avgtemperature) AS min_temp, max(avgtemperature) AS max_temp
FROM $named_disasters JOIN $yearly_means USING (country, year)
WHERE has_type
GROUP BY ALL
