-- The twelve lake columns of each document text, and the reason if it cannot be used.
WITH typed AS (
  SELECT doc, text, json_type, [coalesce(parent, '.'), field] AS path,
    CASE
      WHEN json_type = 'boolean' THEN (text = 'true')::DOUBLE
      WHEN regexp_full_match(text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
      THEN TRY_CAST(text AS DOUBLE)
    END AS figure,
    CASE
      WHEN json_type <> 'string' OR regexp_full_match(text, '\s*[+-]?[0-9]+\s*')
      THEN TRY_CAST(trunc(figure) AS INTEGER)
    END AS whole,
    CASE json_type
      WHEN 'null' THEN false
      WHEN 'string' THEN text <> ''
      ELSE coalesce(figure <> 0, text NOT IN ('[]', '{}'))
    END AS filled
  FROM $json_objects LEFT JOIN $document_members USING (doc)
)
SELECT doc,
  CASE
    WHEN bool_or(path = ['.', 'renewable'] AND json_type <> 'object') THEN 'bad_renewable'
    WHEN bool_or(path = ['.', 'fossil'] AND json_type <> 'object') THEN 'bad_fossil'
  END AS reason,
  max(text) FILTER (path = ['.', 'country']) AS country,
  max(text) FILTER (path = ['.', 'region']) AS region,
  max(figure) FILTER (path = ['renewable', 'hydro_twh']) AS hydro_twh,
  max(figure) FILTER (path = ['renewable', 'solar_twh']) AS solar_twh,
  max(figure) FILTER (path = ['renewable', 'wind_twh']) AS wind_twh,
  max(figure) FILTER (path = ['fossil', 'coal_ton']) AS coal_ton,
  max(figure) FILTER (path = ['fossil', 'gas_m3']) AS gas_m3,
  max(figure) FILTER (path = ['fossil', 'oil_m3']) AS oil_m3,
  max(figure) FILTER (path = ['.', 'nuclear_twh']) AS nuclear_twh,
  CASE
    WHEN bool_or(path = ['.', 'gas_emissions_ton'] AND filled)
    THEN max(figure) FILTER (path = ['.', 'gas_emissions_ton'])
    ELSE max(figure) FILTER (path = ['.', 'gas_emmissions_ton'])
  END AS gas_emissions_ton,
  max(whole) FILTER (path = ['.', 'population']) AS population,
  max(whole) FILTER (path = ['.', 'year']) AS year
FROM typed
GROUP BY doc
