WITH m AS (
  SELECT * REPLACE (
    CAST(MarketCap AS DOUBLE) AS MarketCap,
    CAST(SharePrice AS DOUBLE) AS SharePrice,
    CAST(SharesOnIssue AS FLOAT) AS SharesOnIssue
  ) FROM market_data
)
SELECT * REPLACE (coalesce(MarketDataID, 0) AS MarketDataID, coalesce(MarketCap, 0) AS MarketCap, coalesce(SharePrice, 0) AS SharePrice, coalesce(SharesOnIssue, CAST(0 AS FLOAT)) AS SharesOnIssue) FROM m
