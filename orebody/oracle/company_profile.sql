WITH listed AS (
    SELECT ASX_Code AS ASX, arg_min(struct_pack(n := Company_Name, e := ERP), CompanyID) AS c
    FROM companies WHERE ASX_Code IS NOT NULL GROUP BY ASX_Code
), caps AS (
    SELECT ASX, CAST(MarketCap AS DOUBLE) AS MarketCap FROM market_data WHERE MarketCap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ASX ORDER BY EditDate DESC NULLS LAST, MarketDataID DESC) = 1
), quarters AS (
    SELECT *, CASE WHEN regexp_full_match(Period, '\d{4}Q[1-4]') THEN Period
        WHEN regexp_full_match(Period, 'Q[1-4] \d{4}') THEN Period[4:7] || Period[1:2] END AS quarter
    FROM financials
), latest AS (
    SELECT ASX, quarter AS Period, CAST(BankBalance AS DOUBLE) AS BankBalance,
        abs(CAST(ExplSpend AS DOUBLE) + CAST(DevProdSpend AS DOUBLE)) AS ProjectSpending
    FROM quarters WHERE quarter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ASX ORDER BY quarter DESC, EditDate DESC NULLS LAST, FinancialsID DESC) = 1
), counted AS (
    SELECT ASX_Codes AS ASX, count(DISTINCT ProjectsID) AS Projects FROM projects GROUP BY ALL
), items AS (
    SELECT ASX_Codes AS ASX, trim(unnest(string_split_regex(Priority_Commodities, '[;,]')), E' \t\n\r\f\x0b') AS item FROM projects
), commodities AS (
    SELECT ASX, list_sort(list(DISTINCT item)) AS Commodities FROM items WHERE item <> '' GROUP BY ASX
), names AS (
    SELECT ASXCode AS ASX, lower(trim(regexp_replace(Contact, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'))) AS person
    FROM directors WHERE Resigned IS NULL
), board AS (
    SELECT ASX, list_sort(list(DISTINCT person)) AS Directors FROM names WHERE person <> '' GROUP BY ASX
), raised AS (
    SELECT ASX, CAST(sum(Amount) AS DOUBLE) AS CapitalRaised FROM capital_raises GROUP BY ASX
)
SELECT ASX, c.n AS Company_Name, c.e AS ERP, MarketCap, Period, BankBalance, ProjectSpending,
    coalesce(Projects, 0) AS Projects, coalesce(Commodities, []) AS Commodities, coalesce(Directors, []) AS Directors,
    CapitalRaised
FROM listed LEFT JOIN caps USING (ASX) LEFT JOIN latest USING (ASX) LEFT JOIN counted USING (ASX)
LEFT JOIN commodities USING (ASX) LEFT JOIN board USING (ASX) LEFT JOIN raised USING (ASX)
