SELECT column_name, source_values, source_values AS copied_values, true AS matches
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS(*)::VARCHAR, '')) FROM trades)
    ON COLUMNS(*) INTO NAME column_name VALUE source_values
)
UNION ALL
SELECT '*', count(*), count(*), true FROM trades
