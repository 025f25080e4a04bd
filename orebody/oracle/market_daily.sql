WITH m AS (
  SELECT * REPLACE (
    CAST(MarketCap AS DOUBLE) AS MarketCap,
    CAST(SharePrice AS DOUBLE) AS SharePrice,
    CAST(SharesOnIssue AS FLOAT) AS SharesOnIssue
  ) FROM market_data
)
SELECT * REPLACE (string_split_regex(coalesce(ProjectArea, 'None'), ' ,|;') AS ProjectArea, string_split_regex(coalesce(ProjectCountry, 'None'), ' ,|;') AS ProjectCountry, string_split_regex(coalesce(Priority_Commodities, 'None'), ', ?|;') AS Priority_Commodities) FROM m
