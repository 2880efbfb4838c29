-- Gives the tables after a job the names of the raw tables, for a statement that follows.
WITH raw_conflict_events AS (FROM loaded_conflicts), raw_commodity_prices AS (FROM loaded_prices),
     raw_disaster_events AS (FROM loaded_disasters), raw_weather_data AS (FROM loaded_weather),
     raw_energy_data AS (FROM loaded_energy)
