"""Source and sink helpers that need no external system."""

import pytest

from orebody.sources import jdbc_scan
from orebody.sources.tables import Tables, table_path
from orebody.streaming import jdbc_batch_sink, subscribed, topic_pattern
from tests.helpers import data_dir


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        jdbc_scan(spark, "jdbc:none://host/db", "dbo.T", partition_column="ID", num_partitions=4)


def test_jdbc_batch_sink_is_a_batch_callback():
    sink = jdbc_batch_sink("jdbc:none://host/db", "events", {"user": "u"})
    assert callable(sink)


def test_tables_read_and_normalise(spark):
    t = Tables(spark, data_dir("sf0.001"))
    assert dict(t.start_caps.dtypes)["CUST_StartMarketCap_031042920"] == "float"
    assert dict(t.raw("start_caps").dtypes)["CUST_StartMarketCap_031042920"].startswith("decimal")
    assert table_path("/base", "companies") == "/base/companies.parquet"


def test_subscription_matches_whole_topic_names(spark):
    log = spark.createDataFrame(
        [("evt_meetings",), ("xevt_meetings",), ("audit_trail",), ("evt_",), ("EVT_x",)], "topic string"
    )
    assert sorted(r.topic for r in subscribed(log).collect()) == ["evt_", "evt_meetings"]
    assert topic_pattern("a.b") == "a.b.*"


def test_command_line_writes_one_dataset(spark, tmp_path):
    from orebody.__main__ import main

    out = str(tmp_path / "snap")
    assert main(["dataset", "financial_snapshot", "--base", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_connector_options():
    from orebody.sources import connector_options

    # Made-up address and credentials for the test.
    opts = connector_options("search.example", 9243, user="reader", password="not-a-secret", ssl=True, wan_only=True)
    assert opts == {
        "es.nodes": "search.example", "es.port": "9243", "es.net.ssl": "true", "es.nodes.wan.only": "true",
        "es.net.http.auth.user": "reader", "es.net.http.auth.pass": "not-a-secret",
    }


def test_command_line_prints_a_plan(spark, capsys):
    from orebody.__main__ import main

    assert main(["dataset", "report_spending", "--base", data_dir("sf0.001"), "--explain"]) == 0
    assert "ReadSchema" in capsys.readouterr().out
