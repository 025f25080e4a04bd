WITH sh AS (
  SELECT * REPLACE (
    CAST(Shares AS FLOAT) AS Shares,
    CAST(Percent_Held AS DOUBLE) AS Percent_Held
  ) FROM shareholders
)
SELECT * EXCLUDE (rn) RENAME (ASXCode AS ASX) FROM (SELECT *, row_number() OVER (PARTITION BY Contact ORDER BY HolderID) AS rn FROM sh) WHERE rn = 1
