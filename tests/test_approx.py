"""Approximate statistics stay within their stated error bounds of the exact values."""

from __future__ import annotations

import os

import pytest

from docshelf.plans import stats
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_ids_within_five_percent(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = {r._type: r.ids for r in stats.approx_distinct_ids_per_target(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        "SELECT media_type, count(DISTINCT doc_id) FROM doc_writes WHERE media_type IS NOT NULL AND media_type <> '' "
        "GROUP BY media_type").fetchall())
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * n, (t, got[t], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_size_quantiles_rank_bounds(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    rows = duck(tables).execute(
        "SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, strlen(coalesce(body, '')) AS size "
        "FROM (SELECT DISTINCT file_name, line_no, body, received_at FROM raw_json_docs)").fetchall()
    by_day: dict = {}
    for day, size in rows:
        by_day.setdefault(day, []).append(size)
    got = {r.day: r for r in stats.approx_body_size_quantiles(spark, tables).collect()}
    assert set(got) == set(by_day)
    for day, sizes in by_day.items():
        r = got[day]
        assert r.lines == len(sizes)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in sizes
            assert sum(s <= v for s in sizes) >= (q - 0.01) * len(sizes)
            assert sum(s >= v for s in sizes) >= (1 - q - 0.01) * len(sizes)
