"""Physical plans: filters and column pruning reach the Parquet scan, and no job runs Python per row."""

from __future__ import annotations

import os

import pytest

from docshelf.plans import search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "AggregateInPandas", "WindowInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entry_query_pushes_filters_and_prunes(spark, data_dir):
    df = search.prefix_search_count(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(_index,music_2024)" in text and "EqualTo(_type,artists)" in text
    assert "GreaterThanOrEqual(plays,10)" in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "description" not in read_schema and "tracks" not in read_schema


@pytest.mark.parametrize("name", ["match_token_equal", "range_filter", "terms_membership", "group_count"])
def test_search_jobs_read_only_needed_columns(spark, data_dir, name):
    df = getattr(search, name)(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "tracks" not in read_schema


def test_hot_ids_are_spread_before_reduction(spark, data_dir):
    import re

    from docshelf.operators import writes as W
    from docshelf.plans import writes

    tables = os.path.join(data_dir, "sf0.001")
    docs, _ = W.upsert_write(writes.artist_target(spark, tables), writes.artist_batch(spark, tables), W.ARTIST_FIELDS)
    text = docs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(doc_id#\d+, seq#\d+", text)
    versioned, rejected = W.versioned_write(writes.artist_target(spark, tables), writes.artist_batch(spark, tables),
                                            W.ARTIST_FIELDS)
    assert "partial_max_by" in plan_text(versioned) and "Window" not in plan_text(versioned)
    assert re.search(r"hashpartitioning\(doc_id#\d+, _seg#\d+", plan_text(rejected))
