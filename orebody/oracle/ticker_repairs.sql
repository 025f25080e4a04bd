WITH tickers AS (
    SELECT 'market_data' AS source, ASX AS ticker FROM market_data
    UNION ALL SELECT 'financials', ASX FROM financials
    UNION ALL SELECT 'projects', ASX_Codes FROM projects
    UNION ALL SELECT 'capital_raises', ASX FROM capital_raises
    UNION ALL SELECT 'directors', ASXCode FROM directors
    UNION ALL SELECT 'shareholders', ASXCode FROM shareholders
    UNION ALL SELECT 'start_caps', CUST_ASX_041426558 FROM start_caps
), listed AS (
    SELECT DISTINCT ASX_Code AS code, lower(regexp_replace(ASX_Code, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS plain
    FROM companies WHERE ASX_Code IS NOT NULL
), meant AS (
    SELECT plain, CASE WHEN count(*) = 1 THEN min(code) END AS suggestion FROM listed GROUP BY plain
), unmatched AS (
    SELECT source, ticker, count(*) AS row_count FROM tickers
    WHERE ticker IS NULL OR ticker NOT IN (SELECT code FROM listed) GROUP BY ALL
)
SELECT source, ticker, row_count, suggestion
FROM unmatched LEFT JOIN meant ON plain = lower(regexp_replace(ticker, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g'))
