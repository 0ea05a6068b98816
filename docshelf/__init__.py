"""docshelf: keyed JSON document collections as Spark DataFrames.

A collection (``index/type``) is a set of documents keyed by ``_id``.  The
package reads collections and raw JSON, filters them with token-based and
exact search predicates, applies keyed writes (index, create, update, upsert,
scripted and versioned), routes rows to collections by field or date, and
reshapes nested JSON, dates, arrays and geo values, on tables and streams.
Every operator is a DataFrame transformation; nothing runs outside Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
