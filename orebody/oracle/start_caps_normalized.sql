WITH sc AS (
  SELECT * REPLACE (
    CAST(CUST_StartMarketCap_031042920 AS FLOAT) AS CUST_StartMarketCap_031042920
  ) FROM start_caps
)
SELECT * FROM sc
