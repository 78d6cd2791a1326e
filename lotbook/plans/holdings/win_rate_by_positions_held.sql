-- uses: dated_positions
WITH counted AS (
    SELECT profit AS earned, (
        SELECT count(*) FROM dated_positions AS other
        WHERE other.account_id = one.account_id AND other.entered < one.entered
            AND (NOT other.closed OR other.exit_date >= one.entered)
    ) AS held
    FROM dated_positions AS one
    WHERE closed
)
SELECT least(held, 10)::INT AS positions_held, count(*) AS trades, count(*) FILTER (earned > 0) AS trades_won,
    (2000 * trades_won + trades) // (2 * trades) / 10 AS win_rate, sum(earned)::BIGINT AS profit
FROM counted
GROUP BY positions_held
