SELECT * FROM market_share
