"""Jobs that return JSON text, compared with reference SQL as parsed JSON."""

from __future__ import annotations

import json
import os

import pytest

from docshelf.plans import documents
from tests.compare import duck, norm


def parsed(rows, names, json_cols):
    out = []
    for r in rows:
        d = dict(zip(names, r))
        for c in json_cols:
            if d[c] is not None:
                d[c] = json.dumps(json.loads(d[c]), sort_keys=True)
        out.append(tuple(norm(d[n]) for n in names))
    return sorted(out, key=repr)


def drop_nulls(v):
    if isinstance(v, dict):
        return {k: drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [drop_nulls(x) for x in v]
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_as_json_text_drops_nulls(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = {r[0]: json.loads(r[1]) for r in documents.scan_as_json_text(spark, tables).collect()}
    want = {r[0]: drop_nulls(json.loads(r[1])) for r in duck(tables).execute(documents.SCAN_AS_JSON_TEXT_JSON_SQL).fetchall()}
    assert got == want
