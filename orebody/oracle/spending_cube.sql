WITH quarters AS (
    SELECT *, CASE WHEN regexp_full_match(Period, '\d{4}Q[1-4]') THEN Period
        WHEN regexp_full_match(Period, 'Q[1-4] \d{4}') THEN Period[4:7] || Period[1:2] END AS quarter
    FROM financials WHERE ASX IS NOT NULL
), taken AS (
    SELECT ASX, quarter, EditDate, abs(CAST(ExplSpend AS DOUBLE) + CAST(DevProdSpend AS DOUBLE)) AS spending,
        list_distinct(list_filter(list_transform(string_split_regex(Priority_Commodities, '[;,]'),
            lambda c: trim(c, E' \t\n\r\f\x0b')), lambda c: c <> '')) AS commodities
    FROM quarters WHERE quarter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ASX, quarter ORDER BY EditDate DESC NULLS LAST, FinancialsID DESC) = 1
), located AS (
    SELECT t.ASX, t.quarter, any_value(spending) AS spending, any_value(commodities) AS commodities,
        list(DISTINCT ProjectCountry) FILTER (trim(ProjectCountry, E' \t\n\r\f\x0b') <> '') AS countries
    FROM taken t JOIN quarters q ON q.ASX = t.ASX AND q.quarter = t.quarter AND q.EditDate IS NOT DISTINCT FROM t.EditDate
    GROUP BY ALL
), parts AS (
    SELECT ASX, quarter, spending, country, unnest(CASE WHEN len(commodities) > 0 THEN commodities ELSE ['None'] END) AS commodity
    FROM (SELECT *, unnest(CASE WHEN len(countries) > 0 THEN countries ELSE ['None'] END) AS country FROM located)
), reports AS (
    SELECT * FROM (VALUES (0), (1)) a(p), (VALUES (0), (1)) b(c), (VALUES (0), (1)) d(m), parts
), once AS (
    SELECT DISTINCT CASE p WHEN 1 THEN quarter END AS Period, CASE c WHEN 1 THEN country END AS Country,
        CASE m WHEN 1 THEN commodity END AS Commodity, ASX, quarter, spending
    FROM reports
)
SELECT Period, Country, Commodity, count(DISTINCT ASX) AS Companies, sum(spending) AS ProjectSpending FROM once GROUP BY Period, Country, Commodity
