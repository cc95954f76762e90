SELECT country, year, if(ends_with(source, '_twh'), 'renewable', 'fossil') AS family,
  first(source ORDER BY figure DESC, source) AS most_used, max(figure) AS most_value,
  first(source ORDER BY figure, source) AS least_used, min(figure) AS least_value
FROM $source_figures
WHERE source <> 'nuclear_twh'
GROUP BY ALL
