"""Search jobs over stored documents: filters, counts and named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions import predicates as P
from docshelf.sources.collections import documents, read_collection

KEY = ["_index", "_type", "_id"]


def count_by(df: DataFrame, field: str) -> DataFrame:
    """Documents per value of ``field``; null is a group of its own."""
    return df.groupBy(field).agg(F.count(F.lit(1)).alias("documents"))


def prefix_search_count(spark: SparkSession, tables: str) -> DataFrame:
    """music_2024/artists with a name token starting with 'ka' and at least 10 plays, counted by genre."""
    docs = read_collection(spark, tables, "music_2024", "artists")
    hits = docs.where(P.range_("plays", gte=10) & P.prefix("name", "ka"))
    return count_by(hits, "genre")


def _keys(df: DataFrame, cond) -> DataFrame:
    return df.where(cond).select(*KEY)


def match_token_equal(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose description shares a word with 'Night Harbor'."""
    return _keys(documents(spark, tables), P.match("description", "Night Harbor"))


def term_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Documents having the tag 'Rock' exactly (case-sensitive, multi-valued)."""
    return _keys(documents(spark, tables), P.term("tags", "Rock", multi=True))


def equal_null_safe_match(spark: SparkSession, tables: str) -> DataFrame:
    """Null-safe equality of genre with 'rock' and with null, for every document."""
    return documents(spark, tables).select(
        *KEY, P.equal_null_safe("genre", "rock").alias("eq_rock"), P.equal_null_safe("genre", None).alias("eq_null"))


def range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Released in 1970 to 1999 with a rating above 3.5."""
    import datetime as dt

    utc = dt.timezone.utc
    cond = (P.range_("released", gte=dt.datetime(1970, 1, 1, tzinfo=utc), lt=dt.datetime(2000, 1, 1, tzinfo=utc))
            & P.range_("rating", gt=3.5))
    return documents(spark, tables).where(cond).select(*KEY, "released", "rating")


def terms_membership(spark: SparkSession, tables: str) -> DataFrame:
    """plays in (0, 1, 2, 3, NULL, 3): null and repeated literals are dropped."""
    return documents(spark, tables).where(P.terms("plays", [0, 1, 2, 3, None, 3])).select(*KEY, "plays")


def match_any_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Description has any word of 'Night River', 'CAFÉ' or 'otp'."""
    return _keys(documents(spark, tables), P.match_any("description", ["Night River", "CAFÉ", "otp"]))


def exists_filter(spark: SparkSession, tables: str) -> DataFrame:
    """The multi-valued tags field has a non-null element."""
    return _keys(documents(spark, tables), P.exists("tags", multi=True))


def missing_filter(spark: SparkSession, tables: str) -> DataFrame:
    """links.url has no value (links null, or its url null)."""
    return _keys(documents(spark, tables), P.missing("links.url"))


def prefix_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Description has a word starting with 'Gold', case-insensitively."""
    return _keys(documents(spark, tables), P.prefix("description", "Gold"))


def suffix_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Name has a word ending with 'ra', case-insensitively."""
    return _keys(documents(spark, tables), P.suffix("name", "ra"))


def contains_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Description has a word containing 'ig'."""
    return _keys(documents(spark, tables), P.contains("description", "ig"))


def bool_filter_tree(spark: SparkSession, tables: str) -> DataFrame:
    """(description has 'night' or plays >= 1000) and not genre = 'rock', with two-valued leaves."""
    a = P.match("description", "night")
    b = P.range_("plays", gte=1000)
    c = P.term("genre", "rock")
    return _keys(documents(spark, tables), (a | b) & ~c)


def text_search_query(spark: SparkSession, tables: str) -> DataFrame:
    """'golden ri*' over name and description, default operator AND."""
    return _keys(documents(spark, tables), P.search("golden ri*", ["name", "description"], "and"))


FILTER_MODE_PREDICATES = [
    ("eq_otp", "eq", "OTP"),
    ("in_list", "in", ["OTP", "SFO", "MUC"]),
    ("prefix_o", "prefix", "O"),
    ("suffix_o", "suffix", "O"),
    ("contains_ig", "contains", "ig"),
]


def filter_modes_compare(spark: SparkSession, tables: str) -> DataFrame:
    """Matches of five description predicates under the default, analyzed and strict modes.

    All fifteen counts come from one scan: each is a conditional count.
    """
    docs = documents(spark, tables).select("description")
    aggs, labels = [], []
    for name, kind, value in FILTER_MODE_PREDICATES:
        for mode in P.MODES:
            label = f"{name}__{mode}"
            aggs.append(F.count_if(P.filter_mode(kind, "description", value, mode)).alias(label))
            labels.append((name, mode, label))
    wide = docs.agg(*aggs)
    stack = ", ".join(f"'{n}', '{m}', `{lab}`" for n, m, lab in labels)
    return wide.selectExpr(f"stack({len(labels)}, {stack}) as (predicate, mode, matches)")


def matched_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Names of the named queries (by_night, by_rock, popular) that each document satisfies."""
    named = {
        "by_night": P.match("description", "night"),
        "by_rock": P.term("tags", "rock", multi=True),
        "popular": P.range_("plays", gte=500),
    }
    out = documents(spark, tables).select(*KEY, P.named_matches(named).alias("matched"))
    return out.where(F.size("matched") > 0)


def count_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Count of media documents with the word 'night' in description, and whether there are none."""
    docs = read_collection(spark, tables, "media")
    n = docs.agg(F.count_if(P.match("description", "night")).alias("matches"))
    return n.select("matches", (F.col("matches") == 0).alias("empty"))


def group_count(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of every stored collection."""
    return documents(spark, tables).groupBy("_index", "_type").agg(F.count(F.lit(1)).alias("documents"))


def sort_limit(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The ``n`` documents with most plays (nulls last), ties by _index, _type, _id; ranked from 1."""
    from pyspark.sql import Window as W

    order = [F.col("plays").desc_nulls_last(), F.col("_index"), F.col("_type"), F.col("_id")]
    top = documents(spark, tables).select(*KEY, "plays").orderBy(*order).limit(n)
    return top.select(F.row_number().over(W.orderBy(*order)).cast("int").alias("rank"), *KEY, "plays")


def search_all_fields(spark: SparkSession, tables: str, words: str = "OTP 12 rock", lenient: bool = True) -> DataFrame:
    """Documents in which any word matches a text, exact or number field, with the matching words."""
    docs = documents(spark, tables)
    tests = {word: P.any_field(word, text=["name", "description"], exact=["genre"], lists=["tags"],
                               numbers=["plays", "rating"], lenient=lenient) for word in words.split()}
    terms = F.filter(F.array(*[F.when(test, F.lit(word)) for word, test in tests.items()]), lambda t: t.isNotNull())
    return docs.where(P.any_of(*tests.values())).select("_index", "_type", "_id", terms.alias("terms"))


# --- reference SQL ------------------------------------------------------------
# The same results stated in SQL over the input tables (registered as views
# under their names); tests compare each job with its statement.

_TOKENS = r"regexp_extract_all(lower({c}), '[\p{{L}}\p{{N}}]+')"


def _tok(c: str) -> str:
    return _TOKENS.format(c=c)


PREFIX_SEARCH_COUNT_SQL = f"""
SELECT genre, count(*) AS documents FROM collection_docs
WHERE _index = 'music_2024' AND _type = 'artists' AND plays >= 10
  AND len(list_filter({_tok('name')}, lambda t: starts_with(t, 'ka'))) > 0
GROUP BY genre
"""

MATCH_TOKEN_EQUAL_SQL = f"""
SELECT _index, _type, _id FROM collection_docs WHERE list_has_any({_tok('description')}, ['night', 'harbor'])
"""

TERM_EXACT_SQL = "SELECT _index, _type, _id FROM collection_docs WHERE list_contains(tags, 'Rock')"

EQUAL_NULL_SAFE_MATCH_SQL = """
SELECT _index, _type, _id, genre IS NOT DISTINCT FROM 'rock' AS eq_rock, genre IS NULL AS eq_null FROM collection_docs
"""

RANGE_FILTER_SQL = """
SELECT _index, _type, _id, released, rating FROM collection_docs
WHERE released >= TIMESTAMPTZ '1970-01-01 00:00:00+00' AND released < TIMESTAMPTZ '2000-01-01 00:00:00+00'
  AND rating > 3.5
"""

TERMS_MEMBERSHIP_SQL = "SELECT _index, _type, _id, plays FROM collection_docs WHERE plays IN (0, 1, 2, 3)"

MATCH_ANY_TOKENS_SQL = f"""
SELECT _index, _type, _id FROM collection_docs
WHERE list_has_any({_tok('description')}, ['night', 'river', 'café', 'otp'])
"""

EXISTS_FILTER_SQL = "SELECT _index, _type, _id FROM collection_docs WHERE len(list_filter(tags, lambda x: x IS NOT NULL)) > 0"

MISSING_FILTER_SQL = "SELECT _index, _type, _id FROM collection_docs WHERE links IS NULL OR links.url IS NULL"

PREFIX_FILTER_SQL = f"""
SELECT _index, _type, _id FROM collection_docs
WHERE len(list_filter({_tok('description')}, lambda t: starts_with(t, 'gold'))) > 0
"""

SUFFIX_FILTER_SQL = f"""
SELECT _index, _type, _id FROM collection_docs WHERE len(list_filter({_tok('name')}, lambda t: ends_with(t, 'ra'))) > 0
"""

CONTAINS_FILTER_SQL = f"""
SELECT _index, _type, _id FROM collection_docs WHERE len(list_filter({_tok('description')}, lambda t: contains(t, 'ig'))) > 0
"""

BOOL_FILTER_TREE_SQL = f"""
SELECT _index, _type, _id FROM collection_docs
WHERE (coalesce(list_contains({_tok('description')}, 'night'), false) OR coalesce(plays >= 1000, false))
  AND NOT coalesce(genre = 'rock', false)
"""

TEXT_SEARCH_QUERY_SQL = f"""
SELECT _index, _type, _id FROM collection_docs
WHERE (coalesce(list_contains({_tok('name')}, 'golden'), false) OR coalesce(list_contains({_tok('description')}, 'golden'), false))
  AND (coalesce(len(list_filter({_tok('name')}, lambda t: starts_with(t, 'ri'))) > 0, false)
       OR coalesce(len(list_filter({_tok('description')}, lambda t: starts_with(t, 'ri'))) > 0, false))
"""

MATCHED_QUERIES_SQL = f"""
SELECT * FROM (
  SELECT _index, _type, _id, list_filter([
      CASE WHEN coalesce(list_contains({_tok('description')}, 'night'), false) THEN 'by_night' END,
      CASE WHEN coalesce(list_contains(tags, 'rock'), false) THEN 'by_rock' END,
      CASE WHEN coalesce(plays >= 500, false) THEN 'popular' END], lambda x: x IS NOT NULL) AS matched
  FROM collection_docs) WHERE len(matched) > 0
"""

COUNT_MATCHING_SQL = f"""
SELECT count(*) FILTER (WHERE coalesce(list_contains({_tok('description')}, 'night'), false)) AS matches,
       count(*) FILTER (WHERE coalesce(list_contains({_tok('description')}, 'night'), false)) = 0 AS empty
FROM collection_docs WHERE _index = 'media'
"""

GROUP_COUNT_SQL = "SELECT _index, _type, count(*) AS documents FROM collection_docs GROUP BY _index, _type"

SORT_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC NULLS LAST, _index, _type, _id) AS INTEGER) AS rank,
       _index, _type, _id, plays
FROM collection_docs ORDER BY plays DESC NULLS LAST, _index, _type, _id LIMIT 100
"""


def _mode_sql(name: str, token_test: str, whole_test: str, strict_token_test: str) -> str:
    d = "description"
    return (f"SELECT '{name}' AS predicate, 'default' AS mode, count(*) FILTER (WHERE {d} IS NOT NULL AND ({token_test}) AND ({whole_test})) AS matches FROM collection_docs "
            f"UNION ALL SELECT '{name}', 'analyzed', count(*) FILTER (WHERE {d} IS NOT NULL AND ({token_test})"
            + (f" AND ({whole_test})" if name == "in_list" else "") + ") FROM collection_docs "
            f"UNION ALL SELECT '{name}', 'strict', count(*) FILTER (WHERE {d} IS NOT NULL AND ({strict_token_test}) AND ({whole_test})) FROM collection_docs")


_D = _tok("description")
FILTER_MODES_COMPARE_SQL = " UNION ALL ".join([
    _mode_sql("eq_otp", f"list_contains({_D}, 'otp')", "description = 'OTP'", f"list_contains({_D}, 'OTP')"),
    _mode_sql("in_list", f"list_has_any({_D}, ['otp', 'sfo', 'muc'])", "description IN ('OTP', 'SFO', 'MUC')",
              f"list_has_any({_D}, ['OTP', 'SFO', 'MUC'])"),
    _mode_sql("prefix_o", f"len(list_filter({_D}, lambda t: starts_with(t, 'o'))) > 0", "starts_with(description, 'O')",
              f"len(list_filter({_D}, lambda t: starts_with(t, 'O'))) > 0"),
    _mode_sql("suffix_o", f"len(list_filter({_D}, lambda t: ends_with(t, 'o'))) > 0", "ends_with(description, 'O')",
              f"len(list_filter({_D}, lambda t: ends_with(t, 'O'))) > 0"),
    _mode_sql("contains_ig", f"len(list_filter({_D}, lambda t: contains(t, 'ig'))) > 0", "contains(description, 'ig')",
              f"len(list_filter({_D}, lambda t: contains(t, 'ig'))) > 0"),
])

SEARCH_ALL_FIELDS_SQL = """
WITH w AS (SELECT _index, _type, _id, genre, coalesce(tags, []) AS tags, plays, rating,
                  regexp_split_to_array(coalesce(name, '') || ' ' || coalesce(description, ''), '\\s+') AS words FROM collection_docs),
m AS (SELECT _index, _type, _id, list_filter(['OTP', '12', 'rock'], lambda t: list_contains(words, t) OR coalesce(genre = t, false)
      OR list_contains(tags, t) OR (t = '12' AND (coalesce(plays = 12, false) OR coalesce(rating = 12, false)))) AS terms FROM w)
SELECT * FROM m WHERE len(terms) > 0
"""
