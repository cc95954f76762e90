SELECT *, count(*) AS copies
FROM (FROM energy_consumptions EXCEPT ALL FROM energy_consumptions WHERE COLUMNS(*) IS NULL)
GROUP BY ALL
