WITH figures AS (
  SELECT country, year, disaster_type,
    unnest(['deaths', 'affected', 'damage_usd']) AS figure,
    unnest([deaths::DOUBLE, affected, damage_usd]) AS given
  FROM $named_disasters LEFT JOIN disaster_impact USING (disasterid)
  WHERE has_type AND country IS NOT NULL AND year IS NOT NULL
),
rated AS (SELECT *, if(given >= 0 AND isfinite(given), given, NULL) AS severity FROM figures),
anomalies AS (
  SELECT country, year, temperature - avg(temperature) OVER (PARTITION BY country) AS anomaly
  FROM $listed_country_temperatures
)
SELECT disaster_type,
  CASE
    WHEN year >= first_policy_year THEN 'after'
    WHEN year < first_policy_year THEN 'before'
    ELSE 'no policy'
  END AS policy_period,
  figure, count(*) AS disaster_count, count(severity) AS assessed_count,
  avg(severity) AS mean_severity, exp(avg(ln(1 + severity))) - 1 AS typical_severity,
  count(severity + anomaly) AS measured_count,
  CASE
    WHEN var_pop(anomaly) FILTER (severity IS NOT NULL) > 1e-9
    THEN exp(regr_slope(ln(1 + severity), anomaly))
  END AS factor_per_degree
FROM rated LEFT JOIN anomalies USING (country, year) LEFT JOIN $first_policy_years USING (country)
GROUP BY ALL
