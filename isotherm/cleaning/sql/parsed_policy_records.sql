-- The store's columns of each record, and the reason if the import skips it.
WITH split AS (
  SELECT record_id,
    regexp_full_match(record_text || ';', '(("([^"]|"")*"|[^";][^;]*|);){8,}') AS well_formed,
    list_transform(
      regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1),
      lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS field
  FROM policy_csv
)
SELECT field[4] AS ipcc_region,
  TRY_CAST(regexp_extract(field[3], '^[+-]?[0-9]+\z') AS INTEGER) AS year,
  TRY_CAST(regexp_extract(field[1], '^[+-]?[0-9]+\z') AS BIGINT) AS policy_index,
  TRY_CAST(
    regexp_extract(
      replace(field[7], ',', '.'),
      '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z',
      1
    ) AS FLOAT
  ) AS bm25_score_first,
  field[2] AS policy_raw, field[5] AS policy_type, field[6] AS sector, field[8] AS pays, record_id,
  CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN policy_index IS NULL THEN 'bad_index'
    WHEN year IS NULL THEN 'bad_year'
    WHEN ipcc_region = '' THEN 'missing_region'
  END AS reason
FROM split
