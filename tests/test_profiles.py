"""Capital raises against earlier caps, the people directory and company profiles on small rows."""

from datetime import datetime

from orebody.plans import refresh
from orebody.plans.dilution import capital_raise_dilution
from orebody.plans.profiles import people_directory
from orebody.sources.search import SearchSink, published_counts
from orebody.sources.tables import Tables
from tests.helpers import data_dir


def day(month: int, at: int = 1, hour: int = 0) -> datetime:
    return datetime(2023, month, at, hour)


def test_raises_meet_the_last_cap_before_them(spark):
    market = spark.createDataFrame(
        [
            (1, "AAA", 100.0, 10.0, day(1)), (2, "AAA", 200.0, 0.0, day(3, 5)), (3, "AAA", 300.0, 50.0, day(3, 5)),
            (4, "AAA", None, 1.0, day(3, 6)), (5, "AAA", 900.0, 1.0, day(6)), (6, "AAA", 800.0, 1.0, None),
            (7, None, 700.0, 1.0, day(1)), (8, "BBB", 0.0, 0.0, day(1)),
        ],
        "MarketDataID long, ASX string, MarketCap double, SharesOnIssue double, EditDate timestamp",
    )
    raises = spark.createDataFrame(
        [
            (1, "AAA", day(2), 10.0, 5.0), (2, "AAA", day(3, 5), 30.0, 5.0), (3, "AAA", day(3, 4, 23), 10.0, None),
            (4, "AAA", day(5), 30.0, 5.0), (5, "AAA", None, 1.0, 1.0), (6, None, day(5), 1.0, 1.0),
            (7, "BBB", day(5), 1.0, 1.0), (8, "AAA", datetime(2022, 12, 31), 1.0, 1.0),
        ],
        "RaiseID long, ASX string, Raise_Date timestamp, Amount double, Shares_Issued double",
    )
    rows = {r.RaiseID: (r.CapDate, r.MarketCap, r.CapShare, r.Dilution) for r in capital_raise_dilution(raises, market).collect()}
    nothing = (None, None, None, None)
    assert rows == {
        1: (day(1), 100.0, 0.1, 0.5), 2: (day(3, 5), 300.0, 0.1, 0.1), 3: (day(1), 100.0, 0.1, None),
        4: (day(3, 5), 300.0, 0.1, 0.1), 5: nothing, 6: nothing, 7: (day(1), 0.0, None, None), 8: nothing,
    }


def test_spellings_of_a_name_are_one_person(spark):
    # Made-up names with unusual white space.
    directors = spark.createDataFrame(
        [(" Ann  LEE ", "BBB", None), ("ann lee", "AAA", day(1)), ("Ann Lee", None, None), (" \t", "AAA", None), (None, "AAA", None)],
        "Contact string, ASXCode string, Resigned timestamp",
    )
    holders = spark.createDataFrame([("Ann\nLee", "BBB"), ("ANN LEE", "AAA"), ("Élan Ltd", None)], "Contact string, ASXCode string")
    assert sorted(map(tuple, people_directory(directors, holders).collect())) == [
        ("ann lee", ["AAA", "BBB"], ["BBB"], ["AAA", "BBB"], ["BBB"]), ("élan ltd", [], [], [], []),
    ]


def test_profiles_replace_their_targets(spark, tmp_path):
    tables, sink = Tables(spark, data_dir("sf0.001")), SearchSink(format="parquet", base_path=str(tmp_path))
    for _ in range(2):
        done = refresh.profile_refresh(tables, sink)
    rows = {r.job: r.rows for r in published_counts(spark, sink, done).collect()}
    assert rows["company_profile"] == tables.companies.where("ASX_Code is not null").select("ASX_Code").distinct().count()
    assert rows["people_directory"] > 0
