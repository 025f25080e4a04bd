"""Column lists shared by the jobs.

The lists fix which columns the search documents carry and in what order, so they are written out
plainly here, in the order the documents use.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Ticker column of each source table, and the common spelling used after enrichment.
TICKER = "ASX"
COMPANY_TICKER = "ASX_Code"
PROJECT_TICKER = "ASX_Codes"
PERSON_TICKER = "ASXCode"
START_CAP_TICKER = "CUST_ASX_041426558"
START_CAP_VALUE = "CUST_StartMarketCap_031042920"

# Row ids: the ordering columns that make every one-row-per-key choice repeatable.
COMPANY_ID = "CompanyID"
MARKET_ID = "MarketDataID"
FINANCIALS_ID = "FinancialsID"
PROJECT_ID = "ProjectsID"
RAISE_ID = "RaiseID"
DIRECTOR_ID = "DirectorID"
HOLDER_ID = "HolderID"

# The 45 columns that identify one quarterly report (every financials column except the row id
# and the two per-location columns), in source order.
REPORT_COLUMNS = [
    "Period", "ASX", "EditDate", "AnnDate", "AnnWebLink", "Best_Project_Stage", "Contact",
    "Title", "Priority_Commodities", "CRDate", "NetOperatingCashFlow", "CustomerIncome",
    "OtherIncome", "ExplSpend", "DevProdSpend", "StaffCosts", "AdminCosts", "OtherCosts",
    "ForecastNetOperating", "ForecastIncome", "ForecastExplSpend", "ForecastDevProdSpend",
    "ForecastStaffCost", "ForecastAdminCost", "NetCashInvest", "CashflowNegative",
    "CashflowPositive", "CashflowTotal", "CashflowFin31", "CashflowFin35_39", "BankBalance",
    "Debt", "CRAmount", "Salaries", "EmployeeBenefits", "ConsultingFees", "Exploration",
    "Production", "AllOtherCosts", "Income", "ProfitandLoss", "EarnperShare", "Assets",
    "Liabilities", "Equity",
]

# Per-location columns of a financial report row.
REPORT_AREA = "ProjectArea"
REPORT_COUNTRY = "ProjectCountry"

# The fourteen cash-flow and forecast amounts stored signed but meaning magnitudes.
MAGNITUDE_AMOUNTS = [
    "NetOperatingCashFlow", "CustomerIncome", "OtherIncome", "ExplSpend", "DevProdSpend",
    "StaffCosts", "AdminCosts", "OtherCosts", "ForecastNetOperating", "ForecastIncome",
    "ForecastExplSpend", "ForecastDevProdSpend", "ForecastStaffCost", "ForecastAdminCost",
]

# The three report amounts a financial snapshot carries, in document order.
SNAPSHOT_AMOUNTS = ["BankBalance", "ExplSpend", "DevProdSpend"]

# Per-location columns of a project row (and of a shareholder row).
PROJECT_AREA = "Project_Location_Area"
PROJECT_COUNTRY = "Project_Location_Country"

# Text lists split into arrays by the market documents.
MARKET_LOCATION_LISTS = ["ProjectArea", "ProjectCountry"]
COMMODITY_LIST = "Priority_Commodities"

# Columns of the company-projects dashboard, in document order.
DASHBOARD_COLUMNS = [
    "ASX", "ERP", "BankBalance", "EditDate", "Priority_Commodities", "Project_Location_Area",
    "Project_Location_Continent", "Project_Location_State", "Project_Location_Country",
    "Project_Stage", "ProjectSpending", "MarketCap",
]

# Quarters the dashboard shows by default.
DASHBOARD_PERIODS = ["2023Q1", "2022Q4"]

# Fields of one event message, in declared order: all strings except the coordinates.
EVENT_FIELDS = [
    "AgentOfLeft", "AgentOfLeftFFTT", "AgentOfLeftFFTTId", "AgentOfLeftId", "AgentOfLeftRole",
    "AgentOfPE", "AgentOfRight", "AgentOfRightFFTT", "AgentOfRightFFTTId", "AgentOfRightId",
    "AgentOfRightRole", "AttributionId", "BeginTime", "ClientExtendedPath", "ClientId",
    "ClientParentId", "ClientRootId", "ContainerId", "CreationTime", "CredentialLeft",
    "CredentialLeftFFTT", "CredentialLeftFFTTId", "CredentialLeftId", "CredentialLeftRole",
    "CredentialPE", "CredentialRight", "CredentialRightFFTT", "CredentialRightFFTTId",
    "CredentialRightId", "CredentialRightRole", "EventLabel", "EventTemplate",
    "EventTemplateFFTTId", "EventTemplateMATId", "GatewayLeft", "GatewayLeftFFTT",
    "GatewayLeftFFTTId", "GatewayLeftId", "GatewayLeftRole", "GatewayPE", "GatewayRight",
    "GatewayRightFFTT", "GatewayRightFFTTId", "GatewayRightId", "GatewayRightRole", "Lat",
    "Long", "MeetingId", "MeetingPE", "MeetingParentId", "MeetingParentRole", "MeetingRole",
    "MeetingRootId", "PK", "Registrant", "SegmentId", "SegmentJSON", "SegmentParentId",
    "SegmentRootId", "SegmentTemplate", "SessionId", "UpdateTime",
]
EVENT_DOUBLE_FIELDS = {"Lat", "Long"}


def event_schema() -> StructType:
    """The flat, all-nullable schema of one decoded event message."""
    return StructType(
        [
            StructField(name, DoubleType() if name in EVENT_DOUBLE_FIELDS else StringType(), True)
            for name in EVENT_FIELDS
        ]
    )
