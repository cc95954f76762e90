-- Each raw line with the reason why the yearly means drop it, or "kept".
SELECT *,
  CASE
    WHEN starts_with(line, 'Region') THEN 'header'
    WHEN len(raw) < 8 THEN 'too_short'
    WHEN list_has_any(raw[5:7], ['', '0']) THEN 'bad_date'
    WHEN temperature IS NULL THEN 'bad_number'
    WHEN temperature < 0 THEN 'negative'
    ELSE 'kept'
  END AS outcome
FROM $line_fields
