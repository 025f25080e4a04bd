WITH m AS (
  SELECT * REPLACE (
    CAST(MarketCap AS DOUBLE) AS MarketCap,
    CAST(SharePrice AS DOUBLE) AS SharePrice,
    CAST(SharesOnIssue AS FLOAT) AS SharesOnIssue
  ) FROM market_data
)
SELECT MarketDataID, ASX, MarketCap FROM m WHERE ASX IS NULL OR ASX NOT IN (SELECT ASX_Code FROM companies WHERE ASX_Code IS NOT NULL)
