WITH sc AS (
  SELECT * REPLACE (
    CAST(CUST_StartMarketCap_031042920 AS FLOAT) AS CUST_StartMarketCap_031042920
  ) FROM start_caps
)
SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT CUST_ASX_041426558, CUST_StartMarketCap_031042920 FROM sc)
