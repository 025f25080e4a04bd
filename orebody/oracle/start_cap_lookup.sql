WITH sc AS (
  SELECT * REPLACE (
    CAST(CUST_StartMarketCap_031042920 AS FLOAT) AS CUST_StartMarketCap_031042920
  ) FROM start_caps
),
scap AS (
  SELECT CAST(CUST_StartMarketCap_031042920 AS DOUBLE) AS MarketCap, CUST_ASX_041426558 FROM (
    SELECT *, row_number() OVER (PARTITION BY CUST_ASX_041426558 ORDER BY MarketDataID) AS rn FROM sc
    WHERE CUST_ASX_041426558 IS NOT NULL AND CUST_StartMarketCap_031042920 IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM scap
