SELECT * REPLACE (
    nullif(ticker, '') AS ticker, nullif(trello_trade_review, '') AS trello_trade_review,
    nullif(setup_rating, '') AS setup_rating, nullif(setup_chart, '') AS setup_chart
)
FROM trades
