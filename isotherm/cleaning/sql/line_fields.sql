-- Each raw line with its fields as written and trimmed, and its temperature if that is a number.
SELECT *,
  string_split(line, ',') AS raw,
  list_transform(raw, lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'))
    AS field,
  CASE
    WHEN regexp_full_match(field[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
    THEN TRY_CAST(field[8] AS DOUBLE)
  END AS temperature
FROM temperature_lines
