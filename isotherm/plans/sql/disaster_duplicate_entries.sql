SELECT year, countryid, disastertypeid, disastersubtypeid, lower(trim(eventname, ' ')) AS event,
  count(*) AS entry_count, min(disasterid) AS first_disasterid, max(disasterid) AS last_disasterid
FROM disaster
WHERE event <> '' AND year IS NOT NULL AND countryid IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
