SELECT Period, count(*) AS row_count FROM financials WHERE Period IS NULL OR NOT (contains(Period, 'Q1') OR contains(Period, 'Q2') OR contains(Period, 'Q3') OR contains(Period, 'Q4')) GROUP BY Period
