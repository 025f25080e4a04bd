WITH held AS (
    SELECT DISTINCT ASXCode AS ticker, lower(trim(regexp_replace(Contact, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'))) AS person
    FROM shareholders WHERE ASXCode IS NOT NULL
), lists AS (
    SELECT ticker, count(*) AS holders FROM held WHERE person <> '' GROUP BY ticker
), pairs AS (
    SELECT a.ticker AS ASX, b.ticker AS other, count(*) AS shared_holders
    FROM held a JOIN held b ON a.person = b.person AND a.ticker <> b.ticker WHERE a.person <> '' GROUP BY ALL
), alike AS (
    SELECT ASX, other, shared_holders, shared_holders / (l.holders + o.holders - shared_holders) AS likeness
    FROM pairs JOIN lists l ON l.ticker = ASX JOIN lists o ON o.ticker = other WHERE shared_holders >= 2
)
SELECT * FROM alike WHERE likeness >= 0.2 QUALIFY row_number() OVER (PARTITION BY ASX ORDER BY likeness DESC, other) <= 5
