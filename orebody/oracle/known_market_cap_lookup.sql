WITH m AS (
  SELECT * REPLACE (
    CAST(MarketCap AS DOUBLE) AS MarketCap,
    CAST(SharePrice AS DOUBLE) AS SharePrice,
    CAST(SharesOnIssue AS FLOAT) AS SharesOnIssue
  ) FROM market_data
),
kcap AS (
  SELECT ASX, MarketCap FROM (
    SELECT *, row_number() OVER (PARTITION BY ASX ORDER BY MarketDataID) AS rn
    FROM m WHERE ASX IS NOT NULL AND MarketCap IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM kcap
