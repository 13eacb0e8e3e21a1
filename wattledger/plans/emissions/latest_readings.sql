WITH parsed AS (
    SELECT row_id, monitor_plant_id, clean_id(stack_id) AS stack_id, op_hour, coalesce(as_code(state), 'UNK') AS state,
        try_strptime(regexp_extract(op_date, '^\d\d-\d\d-\d{4}$'), '%m-%d-%Y')::DATE AS local_day,
        finite(op_time) AS op_time, finite(gross_load_mw) AS gross_load_mw, finite(steam_load_klbs) AS steam_load_klbs,
        finite(heat_mmbtu) AS heat_mmbtu, finite(so2_lbs) AS so2_lbs, finite(nox_lbs) AS nox_lbs,
        finite(co2_tons) AS co2_tons, so2_flag, nox_flag, co2_flag, received_at
    FROM stack_hours
)
SELECT * FROM parsed
WHERE monitor_plant_id IS NOT NULL AND stack_id IS NOT NULL AND local_day IS NOT NULL AND op_hour BETWEEN 0 AND 23
QUALIFY row_number() OVER (PARTITION BY monitor_plant_id, stack_id, local_day, op_hour ORDER BY row_id DESC) = 1
