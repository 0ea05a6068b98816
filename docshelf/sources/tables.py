"""Declared schemas of the input tables, and a reader that applies them.

Reading with a declared schema skips footer-based inference, keeps types
stable across files, and lets Parquet prune columns and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINK = "struct<url:string,picture:string>"
TRACK = "struct<title:string,released:timestamp,scores:array<bigint>>"

SCHEMAS: dict[str, str] = {
    "doc_writes": (
        "seq bigint, batch_no int, received_at timestamp, event_time timestamp, doc_id string, "
        "doc_type string, parent_id string, routing string, media_type string, version bigint, ttl string, "
        f"name string, url string, tags array<string>, plays bigint, rating double, links {LINK}, "
        "meta struct<id:string,index:string,version:bigint>"
    ),
    "collection_docs": (
        "_id string, _index string, _type string, _version bigint, _routing string, _parent string, "
        "_timestamp timestamp, _ttl string, name string, description string, url string, pictures string, "
        f"genre string, tags array<string>, plays bigint, rating double, released timestamp, links {LINK}, "
        f"tracks array<{TRACK}>"
    ),
    "raw_json_docs": "file_name string, line_no bigint, body string, received_at timestamp",
    "geo_docs": "place_id bigint, name string, location string, shape string",
    "search_pages": "page_id bigint, scroll_id string, fetched_at timestamp, body string",
    "bulk_responses": (
        "response_id bigint, request_id bigint, attempt int, sent_at timestamp, target string, "
        "docs_sent int, bytes_sent bigint, http_status int, body string"
    ),
    "tuple_log": (
        "msg_id bigint, emitted_at timestamp, attempt int, number int, title string, author string, "
        "lang string, body string, source string"
    ),
    "spans": (
        "span_id bigint, trace_id bigint, parent_id bigint, received_at timestamp, started_at timestamp, "
        "duration_us bigint, service string, operation string, failed boolean, attributes string"
    ),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "template_rules": "position int, path_match string, field_type string",
    "field_mappings": (
        "index_name string, type_name string, field_path string, field_type string, analyzed boolean, "
        "date_format string"
    ),
    "collection_catalog": (
        "index_name string, type_names array<string>, aliases array<string>, shards int, created_at timestamp"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` below ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
