WITH cr AS (
  SELECT * REPLACE (
    CAST(Amount AS DOUBLE) AS Amount,
    CAST(Issue_Price AS DOUBLE) AS Issue_Price,
    CAST(Shares_Issued AS FLOAT) AS Shares_Issued
  ) FROM capital_raises
)
SELECT * FROM cr
