WITH cr AS (
  SELECT * REPLACE (
    CAST(Amount AS DOUBLE) AS Amount,
    CAST(Issue_Price AS DOUBLE) AS Issue_Price,
    CAST(Shares_Issued AS FLOAT) AS Shares_Issued
  ) FROM capital_raises
),
p AS (
  SELECT * REPLACE (
    CAST(Est_Mine_Life AS DOUBLE) AS Est_Mine_Life,
    CAST(Cost_per_tonne AS DOUBLE) AS Cost_per_tonne,
    CAST(Sale_Price_per_tonne AS DOUBLE) AS Sale_Price_per_tonne,
    CAST(Net_Project_Value AS DOUBLE) AS Net_Project_Value,
    CAST(Cost_Stockpile_per_unit AS DOUBLE) AS Cost_Stockpile_per_unit,
    CAST(Cost_Mining_per_unit AS DOUBLE) AS Cost_Mining_per_unit,
    CAST(Cost_Total_per_unit AS DOUBLE) AS Cost_Total_per_unit,
    CAST(Project_Area_Size AS DOUBLE) AS Project_Area_Size,
    CAST(Project_Percent_Ownership AS DOUBLE) AS Project_Percent_Ownership,
    CAST(QT_Expl_Spend AS DOUBLE) AS QT_Expl_Spend,
    CAST(QT_Income AS DOUBLE) AS QT_Income,
    CAST(QT_Prod_Spend AS DOUBLE) AS QT_Prod_Spend,
    CAST(QT_Staff_Costs AS DOUBLE) AS QT_Staff_Costs,
    CAST(QT_Staff_and_Admin_Costs AS DOUBLE) AS QT_Staff_and_Admin_Costs,
    CAST(Resource_Indicated AS DOUBLE) AS Resource_Indicated,
    CAST(Resource_Inferred AS DOUBLE) AS Resource_Inferred,
    CAST(Resource_Measured AS DOUBLE) AS Resource_Measured,
    CAST(Resource_Actual_Amount AS DOUBLE) AS Resource_Actual_Amount,
    CAST(Commodity_Indicated AS DOUBLE) AS Commodity_Indicated,
    CAST(Commodity_Inferred AS DOUBLE) AS Commodity_Inferred,
    CAST(Commodity_Measured AS DOUBLE) AS Commodity_Measured,
    CAST(Commodity_Proven_Total AS DOUBLE) AS Commodity_Proven_Total,
    CAST(Commodity_Probable_Total AS DOUBLE) AS Commodity_Probable_Total,
    CAST(Commodity_Proven_Contained AS DOUBLE) AS Commodity_Proven_Contained,
    CAST(Commodity_Probable_Contained AS DOUBLE) AS Commodity_Probable_Contained,
    CAST(Commodity_Proven_Grade AS DOUBLE) AS Commodity_Proven_Grade,
    CAST(Commodity_Probable_Grade AS DOUBLE) AS Commodity_Probable_Grade,
    CAST(Commodity_Total_Resource AS DOUBLE) AS Commodity_Total_Resource,
    CAST(Commodity_Grade_Indicated AS DOUBLE) AS Commodity_Grade_Indicated,
    CAST(Commodity_Grade_Inferred AS DOUBLE) AS Commodity_Grade_Inferred,
    CAST(Commodity_Grade_Measured AS DOUBLE) AS Commodity_Grade_Measured,
    CAST(Commodity_Cut_Off AS DOUBLE) AS Commodity_Cut_Off,
    CAST(Proven_Probable_Total AS DOUBLE) AS Proven_Probable_Total,
    CAST(Commodity_Production_Cost_per_Unit AS DOUBLE) AS Commodity_Production_Cost_per_Unit,
    CAST(Commodity_Production_Qty AS DOUBLE) AS Commodity_Production_Qty,
    CAST(Commodity_Production_YTD AS DOUBLE) AS Commodity_Production_YTD,
    CAST(Commodity_Production_Grade AS DOUBLE) AS Commodity_Production_Grade,
    CAST(Commodity_Strip_Ratio AS DOUBLE) AS Commodity_Strip_Ratio,
    CAST(Processed_Tonnes AS DOUBLE) AS Processed_Tonnes,
    CAST(Processed_Grade AS DOUBLE) AS Processed_Grade,
    CAST(Processed_Commodity_Produced AS DOUBLE) AS Processed_Commodity_Produced,
    CAST(Processed_Commodity_Sold AS DOUBLE) AS Processed_Commodity_Sold,
    CAST(Total_Ore_Mined AS DOUBLE) AS Total_Ore_Mined,
    CAST(Total_Mined_Grade AS DOUBLE) AS Total_Mined_Grade,
    CAST(Drill_Grade_Low AS DOUBLE) AS Drill_Grade_Low,
    CAST(Drill_Grade_High AS DOUBLE) AS Drill_Grade_High,
    CAST(Drill_Width_Low AS DOUBLE) AS Drill_Width_Low,
    CAST(Drill_Width_High AS DOUBLE) AS Drill_Width_High,
    CAST(Drill_Depth_Low AS DOUBLE) AS Drill_Depth_Low,
    CAST(Drill_Depth_High AS DOUBLE) AS Drill_Depth_High,
    CAST(Drill_Length_Low AS DOUBLE) AS Drill_Length_Low,
    CAST(Drill_Length_High AS DOUBLE) AS Drill_Length_High,
    CAST(Drill_Metres_Drilled AS DOUBLE) AS Drill_Metres_Drilled,
    CAST(Drill_Intercepts_Low AS DOUBLE) AS Drill_Intercepts_Low,
    CAST(Drill_Intercepts_High AS DOUBLE) AS Drill_Intercepts_High
  ) FROM projects
),
f AS (
  SELECT * REPLACE (
    CAST(NetOperatingCashFlow AS DOUBLE) AS NetOperatingCashFlow,
    CAST(CustomerIncome AS DOUBLE) AS CustomerIncome,
    CAST(OtherIncome AS DOUBLE) AS OtherIncome,
    CAST(ExplSpend AS DOUBLE) AS ExplSpend,
    CAST(DevProdSpend AS DOUBLE) AS DevProdSpend,
    CAST(StaffCosts AS FLOAT) AS StaffCosts,
    CAST(AdminCosts AS DOUBLE) AS AdminCosts,
    CAST(OtherCosts AS DOUBLE) AS OtherCosts,
    CAST(ForecastNetOperating AS DOUBLE) AS ForecastNetOperating,
    CAST(ForecastIncome AS DOUBLE) AS ForecastIncome,
    CAST(ForecastExplSpend AS DOUBLE) AS ForecastExplSpend,
    CAST(ForecastDevProdSpend AS DOUBLE) AS ForecastDevProdSpend,
    CAST(ForecastStaffCost AS DOUBLE) AS ForecastStaffCost,
    CAST(ForecastAdminCost AS DOUBLE) AS ForecastAdminCost,
    CAST(NetCashInvest AS DOUBLE) AS NetCashInvest,
    CAST(CashflowNegative AS DOUBLE) AS CashflowNegative,
    CAST(CashflowPositive AS DOUBLE) AS CashflowPositive,
    CAST(CashflowTotal AS DOUBLE) AS CashflowTotal,
    CAST(CashflowFin31 AS DOUBLE) AS CashflowFin31,
    CAST(CashflowFin35_39 AS DOUBLE) AS CashflowFin35_39,
    CAST(BankBalance AS DOUBLE) AS BankBalance,
    CAST(Debt AS DOUBLE) AS Debt,
    CAST(CRAmount AS DOUBLE) AS CRAmount,
    CAST(Salaries AS FLOAT) AS Salaries,
    CAST(EmployeeBenefits AS FLOAT) AS EmployeeBenefits,
    CAST(ConsultingFees AS FLOAT) AS ConsultingFees,
    CAST(Exploration AS DOUBLE) AS Exploration,
    CAST(Production AS DOUBLE) AS Production,
    CAST(AllOtherCosts AS DOUBLE) AS AllOtherCosts,
    CAST(Income AS DOUBLE) AS Income,
    CAST(ProfitandLoss AS DOUBLE) AS ProfitandLoss,
    CAST(EarnperShare AS DOUBLE) AS EarnperShare,
    CAST(Assets AS DOUBLE) AS Assets,
    CAST(Liabilities AS DOUBLE) AS Liabilities,
    CAST(Equity AS DOUBLE) AS Equity
  ) FROM financials
),
ps AS (
  SELECT ASX_Codes AS ASX, Project_Location_State, Project_Stage FROM (
    SELECT *, row_number() OVER (PARTITION BY ASX_Codes ORDER BY ProjectsID, Project_Location_State NULLS FIRST, Project_Stage NULLS FIRST) AS rn
    FROM p WHERE ASX_Codes IS NOT NULL
  ) WHERE rn = 1
),
rep AS (
  SELECT * EXCLUDE (FinancialsID, ProjectArea, ProjectCountry), min(FinancialsID) AS first_id,
    list_sort(list_distinct(list(ProjectArea))) AS areas
  FROM f WHERE ASX IS NOT NULL AND (contains(Period, 'Q1') OR contains(Period, 'Q2') OR contains(Period, 'Q3') OR contains(Period, 'Q4')) GROUP BY ALL
),
snap AS (
  SELECT ASX, BankBalance, ExplSpend, DevProdSpend FROM (
    SELECT *, row_number() OVER (PARTITION BY ASX ORDER BY first_id) AS rn FROM rep WHERE areas <> ['']
  ) WHERE rn = 1
)
SELECT snap.BankBalance, snap.ExplSpend, snap.DevProdSpend, ps.Project_Location_State, ps.Project_Stage, ps.ASX, cr.* EXCLUDE (ASX), snap.ExplSpend + snap.DevProdSpend AS ProjectSpending FROM ps LEFT JOIN cr ON ps.ASX = cr.ASX LEFT JOIN snap ON ps.ASX = snap.ASX
