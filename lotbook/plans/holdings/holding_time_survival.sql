-- uses: trade_figures
WITH lasting AS (
    SELECT cap_group, closed, (CASE WHEN closed THEN exited ELSE DATE '2022-12-31' END - entered)::INT AS days_held
    FROM trade_figures
    WHERE days_held >= 0
), steps AS (
    SELECT DISTINCT cap_group, days_held,
        count(*) OVER (PARTITION BY cap_group ORDER BY days_held DESC) AS at_risk,
        count(*) FILTER (closed) OVER (PARTITION BY cap_group, days_held) AS exits
    FROM lasting
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY cap_group ORDER BY days_held) AS still_held
FROM steps
WHERE exits > 0
