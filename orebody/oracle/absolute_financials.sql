WITH f AS (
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
)
SELECT * REPLACE (abs(NetOperatingCashFlow) AS NetOperatingCashFlow, abs(CustomerIncome) AS CustomerIncome, abs(OtherIncome) AS OtherIncome, abs(ExplSpend) AS ExplSpend, abs(DevProdSpend) AS DevProdSpend, abs(StaffCosts) AS StaffCosts, abs(AdminCosts) AS AdminCosts, abs(OtherCosts) AS OtherCosts, abs(ForecastNetOperating) AS ForecastNetOperating, abs(ForecastIncome) AS ForecastIncome, abs(ForecastExplSpend) AS ForecastExplSpend, abs(ForecastDevProdSpend) AS ForecastDevProdSpend, abs(ForecastStaffCost) AS ForecastStaffCost, abs(ForecastAdminCost) AS ForecastAdminCost) FROM f
