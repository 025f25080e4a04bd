"""Document jobs on small hand-built rows with the real table layouts."""

import datetime as dt

import pytest

from orebody.plans import enriched
from orebody.sources.tables import Tables
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def layouts(spark):
    return Tables(spark, data_dir("sf0.001"))


def rows_like(spark, template, rows):
    """A frame with the template's columns and types; unspecified values are null."""
    names = template.columns
    data = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(data, template.schema)


def test_market_documents_for_company_without_market_rows(spark, layouts):
    companies = rows_like(spark, layouts.companies, [{"CompanyID": 1, "ASX_Code": "AAA", "ERP": "Explorer"}])
    market = rows_like(spark, layouts.market_data, [{"MarketDataID": 1, "ASX": "BBB", "MarketCap": 5.0}])
    projects = rows_like(
        spark, layouts.projects, [{"ProjectsID": 1, "ASX_Codes": "AAA", "Project_Name": "Pit", "Project_Stage": "x"}]
    )
    fin = rows_like(spark, layouts.financials, [])
    rows = enriched.market_enriched(companies, market, projects, fin).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ASX, r.ERP, r.MarketDataID, r.Project_Name) == ("AAA", "Explorer", None, None)
    assert r.ProjectArea == r.ProjectCountry == r.Priority_Commodities == ["None"]


def test_financial_documents_placeholder_for_cap_without_reports(spark, layouts):
    market = rows_like(
        spark,
        layouts.market_data,
        [{"MarketDataID": 1, "ASX": "AAA", "MarketCap": 5.0}, {"MarketDataID": 2, "ASX": "BBB", "MarketCap": None}],
    )
    fin = rows_like(
        spark,
        layouts.financials,
        [
            {"FinancialsID": 1, "ASX": "BBB", "Period": "2023Q1", "ExplSpend": -30.0, "DevProdSpend": 10.0},
            {"FinancialsID": 2, "ASX": "AAA", "Period": "2023FY", "ExplSpend": -30.0},
        ],
    )
    rows = enriched.financials_enriched(fin, market).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ASX, r.MarketCap, r.Period) == ("AAA", 5.0, None)
    assert r.Project_Location_Area == [] and r.ProjectCountry == []
    assert r.Priority_Commodities == ["None"]


def test_financial_documents_spending_before_magnitudes(spark, layouts):
    market = rows_like(spark, layouts.market_data, [{"MarketDataID": 1, "ASX": "AAA", "MarketCap": 5.0}])
    fin = rows_like(
        spark,
        layouts.financials,
        [
            {"FinancialsID": 1, "ASX": "AAA", "Period": "2023Q1", "ExplSpend": -30.0, "DevProdSpend": 10.0,
             "ProjectArea": "WA", "ProjectCountry": "AU"},
            {"FinancialsID": 2, "ASX": "AAA", "Period": "2023Q1", "ExplSpend": -30.0, "DevProdSpend": 10.0,
             "ProjectArea": "NT", "ProjectCountry": None},
            {"FinancialsID": 3, "ASX": "AAA", "Period": "2023Q2", "ProjectArea": ""},
        ],
    )
    rows = enriched.financials_enriched(fin, market).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ExplSpend, r.DevProdSpend, r.ProjectSpending) == (30.0, 10.0, 20.0)
    assert r.Project_Location_Area == ["NT", "WA"] and r.ProjectCountry == ["AU"]


def test_dashboard_rows(spark, layouts):
    companies = rows_like(spark, layouts.companies, [{"CompanyID": 1, "ASX_Code": "AAA", "ERP": "Producer"}])
    market = rows_like(spark, layouts.market_data, [{"MarketDataID": 1, "ASX": "AAA", "MarketCap": 5.0}])
    projects = rows_like(
        spark,
        layouts.projects,
        [
            {"ProjectsID": 1, "CommoditiesID": 1, "ASX_Codes": "AAA", "Priority_Commodities": "Gold, Zinc",
             "Project_Location_Area": "WA"},
            {"ProjectsID": 1, "CommoditiesID": 1, "ASX_Codes": "AAA", "Priority_Commodities": "Gold, Zinc",
             "Project_Location_Area": "NT"},
            {"ProjectsID": 2, "CommoditiesID": 1, "ASX_Codes": "AAA", "Priority_Commodities": "Gold;Zinc",
             "Project_Location_Area": "NT"},
            {"ProjectsID": 2, "CommoditiesID": 1, "ASX_Codes": "AAA", "Priority_Commodities": "Gold;Zinc",
             "Project_Location_Area": "WA"},
        ],
    )
    fin = rows_like(
        spark,
        layouts.financials,
        [
            {"FinancialsID": 1, "ASX": "AAA", "Period": "2023Q1", "BankBalance": 7.0, "ExplSpend": -3.0, "DevProdSpend": 1.0},
            {"FinancialsID": 2, "ASX": "AAA", "Period": "2022Q4", "BankBalance": 7.0, "ExplSpend": -3.0, "DevProdSpend": 1.0},
            {"FinancialsID": 3, "ASX": "AAA", "Period": "2022Q3", "BankBalance": 8.0},
        ],
    )
    rows = enriched.company_projects(companies, projects, market, fin).collect()
    # Same figures in both quarters collapse; the two projects differ only in their commodity
    # text, which splits to the same array after de-duplication, so two identical rows remain.
    assert len(rows) == 2
    assert rows[0] == rows[1]
    r = rows[0]
    assert r.Priority_Commodities == ["Gold", "Zinc"]
    assert r.Project_Location_Area == ["NT", "WA"]
    assert (r.BankBalance, r.ProjectSpending, r.MarketCap, r.ERP) == (7.0, 2.0, 5.0, "Producer")


def test_raise_and_director_documents_need_a_project(spark, layouts):
    projects = rows_like(spark, layouts.projects, [{"ProjectsID": 1, "ASX_Codes": "AAA", "Project_Stage": "Dev"}])
    raises = rows_like(
        spark, layouts.capital_raises, [{"RaiseID": 1, "ASX": "AAA"}, {"RaiseID": 2, "ASX": "ZZZ"}, {"RaiseID": 3}]
    )
    directors = rows_like(
        spark,
        layouts.directors,
        [{"DirectorID": 1, "ASXCode": "ZZZ", "Contact": "A"}, {"DirectorID": 2, "ASXCode": None, "Contact": "B"}],
    )
    fin = rows_like(spark, layouts.financials, [])
    assert [r.RaiseID for r in enriched.capital_raises_enriched(raises, projects, fin).collect()] == [1]
    d = enriched.directors_enriched(directors, projects, fin).collect()
    assert [(r.ASX, r.DirectorID, r.ProjectStage) for r in d] == [("AAA", None, "Dev")]


def test_shareholder_documents_fold_locations(spark, layouts):
    projects = rows_like(spark, layouts.projects, [{"ProjectsID": 1, "ASX_Codes": "AAA", "Project_Stage": "Dev"},
                                                   {"ProjectsID": 2, "ASX_Codes": "BBB"}])
    holders = rows_like(
        spark,
        layouts.shareholders,
        [
            {"HolderID": 1, "ASXCode": "AAA", "Contact": "X", "Project_Location_Area": "", "EditDate": dt.datetime(2023, 1, 1)},
            {"HolderID": 2, "ASXCode": "AAA", "Contact": "Y", "Project_Location_Area": None},
            {"HolderID": 3, "ASXCode": "AAA", "Contact": "X", "Project_Location_Area": "WA", "Project_Location_Country": "AU"},
        ],
    )
    fin = rows_like(spark, layouts.financials, [])
    rows = sorted(
        ((r.ASX, r.HolderID, r.Project_Location_Area, r.Project_Location_Country)
         for r in enriched.shareholders_enriched(holders, projects, fin).collect()),
        key=repr,
    )
    assert rows == [("AAA", 2, [], []), ("AAA", 3, ["WA"], ["AU"]), ("BBB", None, [], [])]
