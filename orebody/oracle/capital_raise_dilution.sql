WITH known AS (
    SELECT r.RaiseID, m.EditDate, m.MarketCap, m.SharesOnIssue,
        row_number() OVER (PARTITION BY r.RaiseID ORDER BY m.EditDate DESC, m.MarketDataID DESC) AS place
    FROM capital_raises r
    JOIN market_data m ON m.ASX = r.ASX AND m.EditDate <= r.Raise_Date
    WHERE m.MarketCap IS NOT NULL
)
SELECT r.RaiseID, r.ASX, r.Raise_Date, CAST(r.Amount AS DOUBLE) AS Amount,
    k.EditDate AS CapDate, CAST(k.MarketCap AS DOUBLE) AS MarketCap,
    CAST(r.Amount AS DOUBLE) / nullif(CAST(k.MarketCap AS DOUBLE), 0) AS CapShare,
    CAST(r.Shares_Issued AS DOUBLE) / nullif(CAST(k.SharesOnIssue AS DOUBLE), 0) AS Dilution
FROM capital_raises r
LEFT JOIN known k ON k.RaiseID = r.RaiseID AND k.place = 1
