SELECT source_file, outcome, count(*) AS line_count, min(line_id) AS first_line_id
FROM $line_outcomes
GROUP BY ALL
