-- The readings that KPIs are computed from.
SELECT * FROM lake_readings
