"""Whole texts of long licences."""

from __future__ import annotations

from importlib.resources import files

from docshelf.llm import licences
from tests.llm.helpers import documents


def test_whole_texts_of_long_licences(spark):
    names = ["Apache-2.0", "GPL-2", "GPL-3", "LGPL-3", "MPL-2.0"]
    texts = [files("docshelf.llm").joinpath(f"licence_files/{name}.txt").read_text(encoding="utf-8") for name in names]
    terms = texts[0][:texts[0].index("APPENDIX")]
    docs = documents(spark, list(enumerate([*texts, terms])))
    found = licences.find_licences(docs, licences.known_licences(spark)).filter("whole_text").collect()
    assert {(r.doc_id, r.licence) for r in found} == set(enumerate([*names, "Apache-2.0"]))
