WITH losses AS (
  SELECT country, disaster_type, year, sum(trunc(damage_usd)) AS loss_usd
  FROM $named_disasters JOIN disaster_impact USING (disasterid)
  WHERE has_country AND has_type AND year IS NOT NULL AND isfinite(damage_usd) AND damage_usd >= 0
  GROUP BY ALL
),
compared AS (
  SELECT own.*, count(*) FILTER (other.loss_usd >= own.loss_usd) AS reached_count,
    sum(other.loss_usd) AS total
  FROM losses AS own JOIN losses AS other
    ON own.country IS NOT DISTINCT FROM other.country
    AND own.disaster_type IS NOT DISTINCT FROM other.disaster_type
  GROUP BY ALL
)
SELECT compared.* EXCLUDE (total), years / reached_count AS return_period_years,
  total / years AS mean_annual_loss_usd
FROM compared, (SELECT count(DISTINCT year) AS years FROM disaster)
