SELECT country, disaster_type, first_policy_year,
  count(*) FILTER (year < first_policy_year) AS before_count,
  count(*) FILTER (year >= first_policy_year) AS after_count,
  (after_count - before_count) / nullif(before_count, 0) AS relative_change
FROM $named_disasters JOIN $first_policy_years USING (country)
WHERE has_type AND year::BIGINT - first_policy_year BETWEEN -5 AND 4
GROUP BY country, disaster_type, first_policy_year
