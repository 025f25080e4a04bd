WITH m AS (
  SELECT * REPLACE (
    CAST(MarketCap AS DOUBLE) AS MarketCap,
    CAST(SharePrice AS DOUBLE) AS SharePrice,
    CAST(SharesOnIssue AS FLOAT) AS SharesOnIssue
  ) FROM market_data
)
SELECT * FROM m WHERE ASX IS NOT NULL AND MarketCap IS NOT NULL
