WITH d AS (
  SELECT * REPLACE (
    CAST(Shares_Held AS FLOAT) AS Shares_Held
  ) FROM directors
)
SELECT * EXCLUDE (rn) RENAME (ASXCode AS ASX) FROM (SELECT *, row_number() OVER (PARTITION BY Contact ORDER BY DirectorID) AS rn FROM d) WHERE rn = 1
