"""The command line: database tables through a stand-in reader, changes only, ingestion of stored messages."""

import pytest

from orebody import __main__ as command
from orebody.sources.tables import read_raw
from tests.helpers import data_dir


def test_daily_load_from_a_database(spark, tmp_path, monkeypatch):
    asked = {}

    def reader(session, url, tables, properties):
        asked.update(url=url, tables=tables, properties=properties)
        return lambda name: read_raw(session, data_dir("sf0.001"), name)

    monkeypatch.setattr(command, "database_reader", reader)
    command.main(["daily", "--database", "jdbc:stand-in", "--table", "financials=dbo.F", "--login", "user=made-up", "--out", str(tmp_path)])
    assert asked == {"url": "jdbc:stand-in", "tables": {"financials": "dbo.F"}, "properties": {"user": "made-up"}}
    stored = spark.read.parquet(str(tmp_path / "capitalraises"))
    assert stored.count() == read_raw(spark, data_dir("sf0.001"), "capital_raises").count() > 0


def test_changes_after_a_first_publication(spark, tmp_path, capsys):
    for _ in range(2):
        command.main(["changes", "--base", data_dir("sf0.001"), "--out", str(tmp_path / "documents")])
    assert "insert" not in capsys.readouterr().out


def test_ingest_goes_on_where_it_stopped(spark, tmp_path):
    log = read_raw(spark, data_dir("sf0.01"), "event_messages")
    log.where("offset % 2 = 0").write.parquet(str(tmp_path / "log"))
    run = ["ingest", "--log", str(tmp_path / "log"), "--out", str(tmp_path / "out"), "--state", str(tmp_path / "state")]
    command.main(run)
    log.where("offset % 2 = 1").write.mode("append").parquet(str(tmp_path / "log"))
    command.main(run)
    stored = [spark.read.parquet(str(tmp_path / "out" / part)).select("topic", "partition", "offset") for part in ("events", "quarantine")]
    assert stored[0].union(stored[1]).exceptAll(log.where("topic like 'evt\\_%'").select("topic", "partition", "offset")).isEmpty()
    assert stored[0].count() + stored[1].count() == log.where("topic like 'evt\\_%'").count()


@pytest.mark.parametrize("words", [["daily"], ["ingest", "--out", "x"], ["daily", "--base", "a", "--database", "b"], ["dataset", "market_daily", "--database", "b"]])
def test_missing_or_conflicting_sources(words):
    with pytest.raises(SystemExit):
        command.main(words)
