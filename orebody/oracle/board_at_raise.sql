WITH terms AS (
    SELECT ASXCode, lower(trim(regexp_replace(Contact, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'))) AS person,
        CAST(Appointed AS DATE) AS appointed, CAST(Resigned AS DATE) AS resigned
    FROM directors
)
SELECT RaiseID, ASX, Raise_Date,
    coalesce(list_sort(list(DISTINCT person) FILTER (person <> '')), []) AS board
FROM capital_raises LEFT JOIN terms ON ASX = ASXCode
    AND CAST(Raise_Date AS DATE) >= coalesce(appointed, DATE '0001-01-01') AND CAST(Raise_Date AS DATE) <= coalesce(resigned, DATE '9999-12-31')
GROUP BY RaiseID, ASX, Raise_Date
