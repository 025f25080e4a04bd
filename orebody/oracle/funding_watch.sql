WITH quarters AS (
    SELECT *, CASE WHEN regexp_full_match(Period, '\d{4}Q[1-4]') THEN Period
        WHEN regexp_full_match(Period, 'Q[1-4] \d{4}') THEN Period[4:7] || Period[1:2] END AS quarter
    FROM financials
), latest AS (
    SELECT ASX, quarter AS Period, CAST(BankBalance AS DOUBLE) AS BankBalance,
        abs(CAST(ExplSpend AS DOUBLE) + CAST(DevProdSpend AS DOUBLE)) AS ProjectSpending,
        make_date(CAST(quarter[1:4] AS INT), 3 * CAST(quarter[6] AS INT) - 2, 1) + INTERVAL 3 MONTH AS following
    FROM quarters WHERE quarter IS NOT NULL AND ASX IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ASX ORDER BY quarter DESC, EditDate DESC NULLS LAST, FinancialsID DESC) = 1
), funded AS (
    SELECT ASX, Period, BankBalance, ProjectSpending, coalesce((
        SELECT sum(CAST(Amount AS DOUBLE)) FROM capital_raises r WHERE r.ASX = l.ASX AND CAST(r.Raise_Date AS TIMESTAMP) >= l.following
    ), 0) AS RaisedSince
    FROM latest l
)
SELECT *, (BankBalance + RaisedSince) / ProjectSpending AS QuartersLeft FROM funded
WHERE ProjectSpending <> 0 AND (BankBalance + RaisedSince) / ProjectSpending < 2
