SELECT ASX_Code AS ASX, count(*) AS company_rows, min(CompanyID) AS kept_company_id FROM companies WHERE ASX_Code IS NOT NULL GROUP BY ASX_Code HAVING count(*) >= 2
