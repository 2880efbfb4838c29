-- The energy rows that have a value and a readable period.
SELECT *, ${period_date:period} AS period_date
FROM raw_energy_data
WHERE value IS NOT NULL AND period_date IS NOT NULL
