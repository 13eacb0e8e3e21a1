WITH ranges (fuel_kind, least_heat, most_heat, factor, least_cost, most_cost) AS (
    VALUES ('coal', 6.5, 29, 2000, 0.5, 7.5), ('gas', 0.3, 3.3, 1000, 1, 35), ('oil', 3, 6.9, 42, 5, 33)
)
SELECT f.* EXCLUDE (mmbtu_per_unit, cost_per_mmbtu),
    CASE WHEN factor IS NULL THEN mmbtu_per_unit ELSE list_filter(
        [mmbtu_per_unit, mmbtu_per_unit * factor, mmbtu_per_unit * 1e-6],
        lambda x: x BETWEEN least_heat AND most_heat)[1] END AS mmbtu_per_unit,
    CASE WHEN factor IS NULL THEN cost_per_mmbtu ELSE list_filter(
        [cost_per_mmbtu, cost_per_mmbtu * 0.01], lambda x: x BETWEEN least_cost AND most_cost)[1] END AS cost_per_mmbtu
FROM load_steam_fuel f LEFT JOIN ranges USING (fuel_kind)
