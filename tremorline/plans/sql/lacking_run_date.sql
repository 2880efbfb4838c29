-- Whether a row is of a run date that the given table lacks and a refresh loads.
pipeline_date BETWEEN DATE '2025-01-01' AND DATE '2025-07-18' AND pipeline_date NOT IN (SELECT pipeline_date FROM $1)
