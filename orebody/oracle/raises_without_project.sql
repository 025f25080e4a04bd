WITH cr AS (
  SELECT * REPLACE (
    CAST(Amount AS DOUBLE) AS Amount,
    CAST(Issue_Price AS DOUBLE) AS Issue_Price,
    CAST(Shares_Issued AS FLOAT) AS Shares_Issued
  ) FROM capital_raises
)
SELECT RaiseID, ASX, Amount FROM cr WHERE ASX IS NULL OR ASX NOT IN (SELECT ASX_Codes FROM projects WHERE ASX_Codes IS NOT NULL)
