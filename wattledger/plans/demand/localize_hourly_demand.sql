WITH clocks AS (
    SELECT d.*, timezone(z.name, timezone('UTC', utc_time)) AS clock_time,
        timezone(z.name, timezone('UTC', utc_time - INTERVAL 1 HOUR)) AS clock_before
    FROM load_hourly_demand d LEFT JOIN pg_timezone_names() z ON z.name = d.timezone
)
SELECT respondent_id, utc_time, timezone, utc_time + to_hours(utc_offset) AS standard_time, clock_time,
    utc_time - to_hours((clock_before = clock_time)::INT) AS round_trip_utc, demand_mwh
FROM clocks
