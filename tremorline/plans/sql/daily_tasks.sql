-- The five daily tasks with their tables.
FROM (VALUES ('conflicts', 'raw_conflict_events'), ('prices', 'raw_commodity_prices'),
             ('disasters', 'raw_disaster_events'), ('weather', 'raw_weather_data'), ('energy', 'raw_energy_data'))
    AS tasks(task, table_name)
