"""Sessions, traces and search from SQL on small rows."""

from __future__ import annotations

import datetime as dt
import os

from docshelf.plans import activity
from docshelf.sources import sql

EVENTS = "event_id long, ts timestamp, user_id long, event_type string"


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1, 23, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_sessions_end_after_a_pause_of_over_thirty_minutes(spark):
    rows = [(1, at(0), 7, "view"), (2, at(30), 7, None), (3, at(60), 7, "buy"), (4, at(60), 7, "buy"),
            (5, at(90.001), 7, "view"), (6, at(10), 8, None)]
    found = {(r.user_id, r.events, tuple(r.types), (r.ended - r.started).total_seconds())
             for r in activity.sessions(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {(7, 4, ("buy", "view"), 3600.0), (7, 1, ("view",), 0.0), (8, 1, (), 0.0)}


def test_levels_of_long_chains_and_loops(spark, tmp_path):
    rows = [(1, i, i - 1 if i else None) for i in range(40)] + [(2, 1, 2), (2, 2, 1), (2, 3, 2), (2, 4, None), (3, 5, 5)]
    linked = spark.createDataFrame(rows, "trace_id long, span_id long, parent long")
    found = {(r.trace_id, r.span_id): r.level for r in activity.levels(spark, linked, str(tmp_path / "levels")).collect()}
    assert found == {(1, i): i + 1 for i in range(40)} | {(2, 4): 1}


def test_a_repeated_load_replaces_documents(spark, tmp_path):
    def load(rows):
        docs = spark.createDataFrame(rows, "_index string, _id string, n long")
        return {tuple(r) for r in activity.load(spark, str(tmp_path / "c"), docs, ["_index", "_id"], ["_index"]).collect()}

    assert load([("a", "1", 1), ("b", "1", 2)]) == {("a", "1", 1), ("b", "1", 2)}
    assert load([("b", "1", 3), ("b", "2", 4)]) == {("a", "1", 1), ("b", "1", 3), ("b", "2", 4)}


def test_search_functions_in_sql(spark, data_dir):
    sql.register(spark, os.path.join(data_dir, "sf0.001"), {"artists": "music_2024/artists"})
    got = spark.sql("""SELECT word_match(t, 'Night owl'), word_prefix(t, 'HAR'), word_suffix(t, 'bor'), word_contains(t, 'igh')
                       FROM VALUES ('NIGHT Harbor'), ('nights'), (NULL), ('') AS v(t)""").collect()
    assert [tuple(r) for r in got] == [(True,) * 4, (False, False, False, True), (False,) * 4, (False,) * 4]
    plan = spark.sql("SELECT _id FROM artists WHERE word_match(name, 'night') AND plays > 10")._jdf.queryExecution().toString()
    assert "GreaterThan(plays,10)" in plan and "EqualTo(_type,artists)" in plan
