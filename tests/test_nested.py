"""Typing and pruning of nested JSON, against plain Python over the same documents."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from docshelf.functions import json as J
from docshelf.operators.prune import max_depth, pruned_json


class Misfit(Exception):
    """Carries the path of a value that can't take its type."""


def plain_long(x, path):
    if isinstance(x, bool) or not (isinstance(x, (int, float)) or isinstance(x, str) and re.fullmatch(r"[+-]?\d+", x)):
        raise Misfit(path)
    return int(x)


def plain_double(x, path):
    try:
        if isinstance(x, (bool, list, dict)):
            raise ValueError
        return float(x)
    except ValueError:
        raise Misfit(path) from None


def plain_string(x, path):
    if isinstance(x, (list, dict)):
        raise Misfit(path)
    return x if isinstance(x, str) else json.dumps(x)


def plain_date(x, path):
    try:
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(x))
        found = dt.datetime.fromisoformat(x)
        return found if found.tzinfo is None else found.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        raise Misfit(path) from None


def depth(x):
    return 1 + max(map(depth, x), default=0) if isinstance(x, list) else 0


def plain_list(x, levels, path, item):
    if x is None or x == "":
        return None
    if not levels:
        return item(x, path)
    return [plain_list(e, levels - 1, path, item) for e in (x if depth(x) >= levels else [x])]


def plain_object(x, path, fields):
    if x is None or x == "":
        return None
    if not isinstance(x, dict):
        raise Misfit(path)
    return {n: None if x.get(n) in (None, "") and not isinstance(x.get(n), (int, float)) else f(x[n], f"{path}.{n}")
            for n, f in fields.items()}


def plain_nested(body):
    bar = {"date": plain_date, "scores": lambda x, p: plain_list(x, 2, p, plain_long)}
    what = {"bar": lambda x, p: plain_list(x, 1, p, lambda e, q: plain_object(e, q, bar)), "what": plain_string}
    return {"tags": plain_list(body.get("tags"), 1, "tags", plain_string),
            "nested": plain_object(body.get("nested"), "nested", what)}


def parsed(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def plain(value):
    """Rows as dictionaries, at every depth."""
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def results(rows, typed):
    """Split rows into typed values and paths of misfits, by key."""
    fine, misfits = {}, {}
    for key, text in rows:
        body = parsed(text)
        if body is not None:
            try:
                fine[key] = typed(body)
            except Misfit as misfit:
                misfits[key] = misfit.args[0]
    return fine, misfits


def rejected(spark, job):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") + f"/docshelf/{job}"
    newest = max((os.path.join(root, d) for d in os.listdir(root)), key=os.path.getmtime)
    return spark.read.parquet(f"{newest}/rejected").collect()


def plain_span(body):
    headers = {"host": plain_string, "retry": plain_long, "agent": plain_string}
    request = {"bytes": plain_long, "headers": lambda x, p: plain_object(x, p, headers)}
    http = {"method": plain_string, "status": plain_long, "request": lambda x, p: plain_object(x, p, request)}
    metrics = body.get("metrics")
    if metrics not in (None, "") and not isinstance(metrics, dict):
        raise Misfit("metrics")
    return {"http": plain_object(body.get("http"), "http", http),
            "host": plain_object(body.get("host"), "host", {"ip": plain_string, "port": plain_long}),
            "metrics": None if metrics in (None, "") else {
                k: None if v is None or v == "" else plain_double(v, f"metrics.{k}") for k, v in metrics.items()}}


def plain_pruned(x, path, excludes):
    if isinstance(x, dict):
        below = {k: f"{path}.{k}" if path else k for k in x}
        return {k: plain_pruned(v, below[k], excludes) for k, v in x.items()
                if not any(re.fullmatch(re.escape(e).replace(r"\*", ".*"), below[k], re.DOTALL) for e in excludes)}
    return [plain_pruned(e, path, excludes) for e in x] if isinstance(x, list) else x


def test_pruning_at_every_depth(spark):
    body = {"a": {"secret": 1, "b": [{"secret": 2, "c": [[{"secret": 3, 'k"\\.x': None}]]}, "secret", [], {}]}, "secretly": [1.5]}
    docs = spark.createDataFrame([(json.dumps(body),), ('{"x": "[[[[[[{"}',)], "body string")
    levels = max_depth(docs, "body")
    assert levels == 7
    rows = docs.select(pruned_json(J.parse("body"), ["*.secret"], levels)).collect()
    assert [json.loads(r[0]) for r in rows] == [plain_pruned(body, "", ["*.secret"]), {"x": "[[[[[[{"}]
