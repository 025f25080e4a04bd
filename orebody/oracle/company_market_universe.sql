WITH c AS (SELECT * FROM companies),
m AS (
  SELECT * REPLACE (
    CAST(MarketCap AS DOUBLE) AS MarketCap,
    CAST(SharePrice AS DOUBLE) AS SharePrice,
    CAST(SharesOnIssue AS FLOAT) AS SharesOnIssue
  ) FROM market_data
),
company1 AS (
  SELECT ASX_Code AS ASX, ERP FROM (
    SELECT *, row_number() OVER (PARTITION BY ASX_Code ORDER BY CompanyID) AS rn
    FROM c WHERE ASX_Code IS NOT NULL
  ) WHERE rn = 1
)
SELECT company1.ERP, company1.ASX, m.* EXCLUDE (ASX) FROM company1 LEFT JOIN m ON company1.ASX = m.ASX
