WITH c AS (SELECT * FROM companies),
company1 AS (
  SELECT ASX_Code AS ASX, ERP FROM (
    SELECT *, row_number() OVER (PARTITION BY ASX_Code ORDER BY CompanyID) AS rn
    FROM c WHERE ASX_Code IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM company1
