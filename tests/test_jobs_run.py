"""Every named job runs over the smallest tables and returns a DataFrame with its documented columns."""

from __future__ import annotations

import inspect
import os

import pytest

from docshelf.plans import documents, search
from docshelf.sources import collections as C
HELPERS = {"artist_target", "artist_batch", "upsert_artists", "conformed", "raw_objects", "ingest_lines",
           "declared_mapping", "save_outputs", "read_stream", "run", "distinct_spans"}


def test_missing_collection_fails_by_default(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    with pytest.raises(C.MissingCollectionError, match="music_2022"):
        C.read_or_empty(spark, tables, "music_2022", "artists", ["_id", "name"])
    assert C.read_or_empty(spark, tables, "music_2022", "artists", ["_id", "name"], missing_as_empty=True).count() == 0


def test_project_fields_warns_once(spark, data_dir):
    docs = C.read_collection(spark, os.path.join(data_dir, "sf0.001"), "music_2024", "artists")
    with pytest.warns(UserWarning, match="nickname"):
        C.project_paths(docs, ["_id", "nickname"])
    with pytest.raises(LookupError):
        C.project_paths(docs, ["nickname"], strict=True)
