"""Search predicates as two-valued Columns.

Each function returns a Column that is never null: a leaf on a missing
field is false, so ``~p`` keeps documents without the field, as a search
``must_not`` does.  ``multi=True`` marks an array field; the predicate then
holds when any element matches.  Scalar leaves are written as
``c.isNotNull() & test`` so that Parquet can still take the pushed filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docshelf.functions import text as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(arr: Column, fn) -> Column:
    return F.coalesce(F.exists(arr, fn), F.lit(False))


def match_all() -> Column:
    return F.lit(True)


def match(c, value: str, analyzer: str = "standard", multi: bool = False) -> Column:
    """Analyzed equality: the field shares a token with the value."""
    words = T.analyze(value, analyzer)
    if multi:
        return _any(_col(c), lambda x: T.has_token(x, words, analyzer))
    return T.has_token(c, words, analyzer)


def term(c, value, multi: bool = False) -> Column:
    """Exact comparison with the stored (unanalyzed) value."""
    c = _col(c)
    if value is None:
        return missing(c, multi=multi)
    if multi:
        return F.coalesce(F.array_contains(c, F.lit(value)), F.lit(False))
    return c.isNotNull() & (c == F.lit(value))


def term_token(c, value: str) -> Column:
    """Exact comparison with the tokens of an analyzed field (the value is not analyzed)."""
    return T.has_token(c, [value])


def equal_null_safe(c, value) -> Column:
    """``<=>``: a null literal asks for a missing value; never null itself."""
    c = _col(c)
    if value is None:
        return c.isNull()
    return c.eqNullSafe(F.lit(value))


def range_(c, gt=None, gte=None, lt=None, lte=None, multi: bool = False) -> Column:
    """Bounded comparison; a bound left as None is open."""
    def test(x: Column) -> Column:
        parts = [x.isNotNull()]
        if gt is not None:
            parts.append(x > F.lit(gt))
        if gte is not None:
            parts.append(x >= F.lit(gte))
        if lt is not None:
            parts.append(x < F.lit(lt))
        if lte is not None:
            parts.append(x <= F.lit(lte))
        return reduce(lambda a, b: a & b, parts)

    if multi:
        return _any(_col(c), test)
    return test(_col(c))


def terms(c, values, multi: bool = False) -> Column:
    """Exact membership; null and repeated literals are dropped, an empty list matches nothing."""
    kept = []
    for v in values:
        if v is not None and v not in kept:
            kept.append(v)
    if not kept:
        return F.lit(False)
    c = _col(c)
    if multi:
        return F.coalesce(F.arrays_overlap(c, F.array(*[F.lit(v) for v in kept])), F.lit(False))
    return c.isNotNull() & c.isin(kept)


def match_any(c, values, analyzer: str = "standard", multi: bool = False) -> Column:
    """Analyzed membership: any token of any listed string."""
    words = sorted({w for v in values if v is not None for w in T.analyze(v, analyzer)})
    if multi:
        return _any(_col(c), lambda x: T.has_token(x, words, analyzer))
    return T.has_token(c, words, analyzer)


def exists(c, multi: bool = False) -> Column:
    """The field has a value; for an array, at least one non-null element."""
    c = _col(c)
    if multi:
        return _any(c, lambda x: x.isNotNull())
    return c.isNotNull()


def missing(c, multi: bool = False) -> Column:
    return ~exists(c, multi=multi)


def prefix(c, value: str, strict: bool = False, multi: bool = False) -> Column:
    """Some token starts with the value, lower-cased unless ``strict``."""
    v = value if strict else value.lower()
    if multi:
        return _any(_col(c), lambda x: T.has_token_prefix(x, v))
    return T.has_token_prefix(c, v)


def suffix(c, value: str, strict: bool = False, multi: bool = False) -> Column:
    v = value if strict else value.lower()
    if multi:
        return _any(_col(c), lambda x: T.has_token_suffix(x, v))
    return T.has_token_suffix(c, v)


def contains(c, value: str, strict: bool = False, multi: bool = False) -> Column:
    v = value if strict else value.lower()
    if multi:
        return _any(_col(c), lambda x: T.has_token_containing(x, v))
    return T.has_token_containing(c, v)


def all_of(*preds: Column) -> Column:
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def any_of(*preds: Column) -> Column:
    return reduce(lambda a, b: a | b, preds, F.lit(False))


def query_and_filters(query: Column | None, *filters: Column) -> Column:
    """A collection's base query ANDed with later filters; no query means match all."""
    return all_of(query if query is not None else match_all(), *filters)


def search(terms_text: str, fields: list[str], operator: str = "and", analyzer: str = "standard") -> Column:
    """Words over several fields: a word ending in ``*`` is a token prefix, others whole tokens.

    With ``and`` every word must match in some field (words may match different
    fields); with ``or`` one word suffices.
    """
    word_tests = []
    for word in terms_text.split():
        if word.endswith("*"):
            tests = [T.has_token_prefix(f, word[:-1].lower()) if analyzer == "standard" else
                     F.col(f).isNotNull() & F.exists(T.tokens(f, analyzer), lambda t: t.startswith(word[:-1]))
                     for f in fields]
        else:
            tests = [match(f, word, analyzer) for f in fields]
        word_tests.append(any_of(*tests))
    if not word_tests:
        return F.lit(True)
    return all_of(*word_tests) if operator.lower() == "and" else any_of(*word_tests)


def any_field(word: str, text: list[str], exact: list[str], lists: list[str], numbers: list[str],
              analyzer: str = "whitespace", lenient: bool = False) -> Column:
    """A word in some field: a token of a text, a whole value or list item, or the value of a number.

    A word that is no number can't be compared with numbers: that is an error
    unless ``lenient``, where it matches none.
    """
    tests = [match(f, word, analyzer) for f in text] + [term(f, word) for f in exact] + [term(f, word, multi=True) for f in lists]
    try:
        value = float(word)
    except ValueError:
        if numbers and not lenient:
            raise ValueError(f"{word!r} is no number, as the fields {', '.join(numbers)} are") from None
    else:
        tests += [F.coalesce(F.col(f) == value, F.lit(False)) for f in numbers]
    return any_of(*tests)


def named_matches(named: dict[str, Column]) -> Column:
    """Names of the satisfied queries, in the given order, each once."""
    return F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in named.items()]), lambda x: x.isNotNull())


# --- filter modes -----------------------------------------------------------

MODES = ("default", "analyzed", "strict")


def _whole_form(kind: str, c: Column, value) -> Column:
    if kind == "eq":
        return c.isNotNull() & (c == F.lit(value))
    if kind == "in":
        return c.isNotNull() & c.isin([v for v in value if v is not None])
    if kind == "prefix":
        return c.isNotNull() & c.startswith(value)
    if kind == "suffix":
        return c.isNotNull() & c.endswith(value)
    if kind == "contains":
        return c.isNotNull() & c.contains(value)
    raise ValueError(kind)


def _token_form(kind: str, c: Column, value, strict: bool) -> Column:
    if kind == "eq":
        return term_token(c, value) if strict else match(c, value)
    if kind == "in":
        vals = [v for v in value if v is not None]
        return T.has_token(c, vals) if strict else match_any(c, vals)
    if kind == "prefix":
        return prefix(c, value, strict=strict)
    if kind == "suffix":
        return suffix(c, value, strict=strict)
    if kind == "contains":
        return contains(c, value, strict=strict)
    raise ValueError(kind)


def filter_mode(kind: str, c, value, mode: str = "default") -> Column:
    """A text predicate as evaluated under one filter mode.

    ``analyzed``: the search alone (token form, value lower-cased); ``IN`` is
    always rechecked with the plain SQL test.  ``default``: the search and
    the SQL test both hold.  ``strict``: the value is compared unanalyzed with
    the tokens, and the SQL test must hold too.
    """
    c = _col(c)
    if mode == "analyzed":
        p = _token_form(kind, c, value, strict=False)
        return p & _whole_form(kind, c, value) if kind == "in" else p
    if mode == "default":
        return _token_form(kind, c, value, strict=False) & _whole_form(kind, c, value)
    if mode == "strict":
        return _token_form(kind, c, value, strict=True) & _whole_form(kind, c, value)
    raise ValueError(f"unknown filter mode {mode!r}")
