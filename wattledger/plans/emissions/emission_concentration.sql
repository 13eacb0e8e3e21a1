WITH masses AS (
    SELECT report_year, state, unnest(['so2_lbs', 'nox_lbs', 'co2_tons']) AS pollutant,
        unnest([so2_lbs, nox_lbs, co2_tons]) AS mass
    FROM load_hourly_emissions
), curves AS (
    SELECT *, sum(mass) OVER (
        PARTITION BY report_year, state, pollutant ORDER BY mass NULLS LAST ROWS UNBOUNDED PRECEDING) AS so_far
    FROM masses
), areas AS (
    -- One less twice the area under the Lorenz curve.
    SELECT report_year, state, pollutant, count(*) AS readings,
        CASE WHEN min(mass) < 0 THEN 'negative' WHEN max(mass) = 0 THEN 'no_emissions' END AS problem,
        CASE WHEN problem IS NULL THEN 1 - sum(2 * so_far - mass) / sum(mass) / count(mass) END AS gini
    FROM curves
    GROUP BY 1, 2, 3
)
SELECT report_year, state, max(readings) AS readings,
    max(gini) FILTER (pollutant = 'so2_lbs') AS so2_gini,
    max(gini) FILTER (pollutant = 'nox_lbs') AS nox_gini,
    max(gini) FILTER (pollutant = 'co2_tons') AS co2_gini,
    string_agg(pollutant || '=' || problem, '|' ORDER BY pollutant) AS errors
FROM areas
GROUP BY 1, 2
