WITH mines AS (
    SELECT min(row_id) AS first_row_id, mine_name, mine_state, mine_county, count(*) AS deliveries
    FROM clean_receipts
    WHERE mine_name IS NOT NULL AND mine_state IS NOT NULL
    GROUP BY mine_name, mine_state, mine_type, mine_county, mine_number
), states AS (
    SELECT as_code(state) AS state_code, left(min(county_fips), 2) AS state_number
    FROM county_shapes
    GROUP BY ALL
), placed AS (
    SELECT mines.*, min(state_code) AS state, arg_min(state_number, state_code) AS state_fips
    FROM mines
    LEFT JOIN states ON mine_state = state_code OR as_number(mine_state) = as_number(state_number)
    GROUP BY ALL
)
SELECT placed.*, state_fips || mine_county AS county_fips, county_name
FROM placed
LEFT JOIN county_shapes c ON c.county_fips = state_fips || mine_county
