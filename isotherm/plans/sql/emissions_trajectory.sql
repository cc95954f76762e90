WITH emissions AS MATERIALIZED $yearly_emissions
SELECT country, now.year, now.emissions_ton,
  max(now.emissions_ton - past.emissions_ton) FILTER (past.year = now.year::BIGINT - 1)
    AS change_ton,
  sum(past.emissions_ton ORDER BY past.year) AS cumulative_ton,
  first(past.year ORDER BY past.emissions_ton DESC, past.year) AS peak_year
FROM emissions AS now JOIN emissions AS past USING (country)
WHERE past.year <= now.year
GROUP BY country, now.year, now.emissions_ton
