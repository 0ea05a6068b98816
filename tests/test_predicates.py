"""Search predicates on small rows built here, checked against the documented counts and plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from docshelf.functions import predicates as P


@pytest.fixture(scope="module")
def trips(spark):
    utc = dt.timezone.utc
    rows = [("jan", "SFO", "business", None, dt.datetime(2015, 12, 28, 20, 3, 10, tzinfo=utc)),
            ("feb", "OTP", None, 5, dt.datetime(2013, 12, 28, 20, 3, 10, tzinfo=utc)),
            ("long", "MUC OTP SFO JFK", None, 3, dt.datetime(2012, 12, 28, 20, 3, 10, tzinfo=utc))]
    return spark.createDataFrame(rows, "tag string, airport string, reason string, participants long, date timestamp")


def count(df, cond):
    return df.where(cond).count()


@pytest.mark.parametrize("kind,value,expected", [
    ("eq", "OTP", (1, 2, 0)),
    ("in", ["OTP", "SFO", "MUC"], (2, 2, 0)),
    ("prefix", "O", (1, 2, 0)),
    ("suffix", "O", (1, 2, 0)),
])
def test_filter_modes_on_airport(trips, kind, value, expected):
    got = tuple(count(trips, P.filter_mode(kind, "airport", value, m)) for m in ("default", "analyzed", "strict"))
    assert got == expected


def test_filter_modes_on_reason(trips):
    assert [count(trips, P.filter_mode("contains", "reason", "us", m)) for m in P.MODES] == [1, 1, 1]
    combined = {m: count(trips, P.filter_mode("contains", "reason", "us", m) | P.filter_mode("eq", "airport", "OTP", m))
                for m in P.MODES}
    assert combined == {"default": 2, "analyzed": 3, "strict": 1}
    both = {m: count(trips, P.exists("reason") & P.filter_mode("suffix", "airport", "O", m)) for m in P.MODES}
    assert both == {"default": 1, "analyzed": 1, "strict": 0}


def test_numeric_predicates(trips):
    assert count(trips, P.range_("participants", gt=3)) == 1
    assert count(trips, P.range_("participants", gte=3)) == 2
    assert count(trips, P.range_("participants", lt=5)) == 1
    assert count(trips, P.range_("participants", lte=5)) == 2
    assert count(trips, P.missing("participants")) == 1
    assert count(trips, P.terms("participants", [1, 2, 3])) == 1
    assert count(trips, P.terms("participants", [None])) == 0


def test_negation_keeps_missing(trips):
    assert count(trips, ~P.match("reason", "business")) == 2


@pytest.fixture(scope="module")
def texts(spark):
    # Made up for the test, odd on purpose: null, blank, accents, Greek letters, punctuation inside words.
    rows = [(1, "Golden river"), (2, None), (3, "   "), (4, "CAFÉ de la gare"), (5, "cafe"), (6, "Κάρα ra-ra"),
            (7, "big.iguana"), (8, "ri*val golden"), (9, "goldfish RIVER")]
    return spark.createDataFrame(rows, "id int, t string")


def ids(df, cond):
    return sorted(r[0] for r in df.where(cond).select("id").collect())


def test_named_matches(spark):
    df = spark.createDataFrame([(1, "night", ["rock"], 10), (2, None, None, None), (3, "day", ["Rock"], 900)],
                               "id int, d string, tags array<string>, plays long")
    out = df.select("id", P.named_matches({"by_night": P.match("d", "night"), "by_rock": P.term("tags", "rock", multi=True),
                                           "popular": P.range_("plays", gte=500)}).alias("m")).orderBy("id").collect()
    assert [r.m for r in out] == [["by_night", "by_rock"], [], ["popular"]]


def test_dotted_capital_i_belongs_to_its_word(spark):
    texts = spark.createDataFrame([("İgold İharbor",), ("i gold harbor",), ("DİYAR",)], "t string")

    def found(predicate):
        return [bool(r[0]) for r in texts.select(predicate).collect()]

    assert found(P.match("t", "gold")) == [False, True, False]
    assert found(P.prefix("t", "Gold")) == [False, True, False]
    assert found(P.match("t", "İGOLD")) == [True, False, False]
    assert found(P.prefix("t", "i")) == [True, True, False]
    assert found(P.suffix("t", "İyar")) == [False, False, True]
    assert found(P.contains("t", "yar")) == [False, False, True]
    assert found(P.match_any("t", ["diyar", "Dİyar"])) == [False, False, True]
