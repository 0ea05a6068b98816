"""Collections and search predicates by name from SQL.

``register`` makes collections temporary views and adds the word searches as SQL functions, so that a statement such as
``SELECT name FROM artists WHERE word_match(description, 'night') AND plays > 10`` runs on stored documents.  Functions and
views are expanded into the statement's plan: Spark still pushes its other conditions and its columns to the scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from docshelf.functions.text import TOKEN_PATTERN
from docshelf.sources.collections import read_resource


def _words(text: str) -> str:
    return f"transform(regexp_extract_all({text}, r'{TOKEN_PATTERN}', 0), w -> lower(w))"


#: Search functions of (field, value) and the condition each stands for.  None is ever null: a missing field is false.
FUNCTIONS = {
    "word_match": f"arrays_overlap({_words('field')}, {_words('value')})",
    "word_prefix": f"exists({_words('field')}, w -> startswith(w, lower(value)))",
    "word_suffix": f"exists({_words('field')}, w -> endswith(w, lower(value)))",
    "word_contains": f"exists({_words('field')}, w -> contains(w, lower(value)))",
}


def register(spark: SparkSession, tables: str, collections: dict[str, str]) -> None:
    """Make each named resource (``index/type``, patterns and aliases included) a view, and add the search functions.

    A temporary view or function of the same name is replaced.
    """
    for name, condition in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(field STRING, value STRING) RETURNS BOOLEAN "
                  f"RETURN coalesce({condition}, false)")
    for name, resource in collections.items():
        read_resource(spark, tables, resource).createOrReplaceTempView(name)
