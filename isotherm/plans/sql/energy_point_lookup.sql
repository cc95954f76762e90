FROM energy_consumptions WHERE country = 'Varnessa' AND year = 2020
