"""Benchmark items, secrets, licences and personal data in small texts.  All credentials and people are made up."""

from __future__ import annotations

import random
import re
import textwrap
import uuid

from pyspark.sql import functions as F

from docshelf.llm import decontamination, licences, secret_scan, surrogates
from docshelf.llm.licence_texts import FULL_TEXTS, KNOWN
from tests.llm.helpers import ODD, by_id, documents

WORDS = "river stone cloud lamp tiger bread music north paper glass".split()


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def plain_tiles(text, item, shortest):
    """Greedy string tiling, comparing every pair of positions."""
    used_text, used_item, total = [False] * len(text), [False] * len(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and not used_text[i + n] and not used_item[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return total
        used_text[i:i + n], used_item[j:j + n], total = [True] * n, [True] * n, total + n


def test_tiling_covers_as_much_as_the_plain_version():
    rng = random.Random(6)
    for _ in range(40):
        item = [rng.choice(WORDS) + str(rng.randrange(3)) for _ in range(30)]
        cuts = sorted(rng.sample(range(1, 30), 3))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, 30])]
        rng.shuffle(parts)
        text = [w for p in parts for w in [*p, "between"]]
        known = decontamination.prepare([(1, " ".join(item))], 4)
        found = list(decontamination.matches(" ".join(text), known, 4, 0.01))
        covered = sum(t["words"] for t in found[0][2]) if found else 0
        assert abs(covered - plain_tiles(text, item, 4)) <= 3  # equally long matches can be marked in another order


def test_benchmark_items_whole_reordered_and_absent(spark):
    first = "The quick brown fox jumps over the lazy dog near the old mill."
    second = "A train leaves the station at noon and reaches the coast by night."
    item = f"{first} {second}"
    docs = documents(spark, [(1, f"Intro. {item} Outro."), (2, f"{second.upper()} filler {first}"),
                             (3, "the quick brown fox jumps away"), (4, "nothing of it"), (5, None)])
    found = decontamination.contaminated(docs, items(spark, [(9, item), (8, "too short"), (7, None)]))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (2, 9)}


def test_benchmark_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    texts = [" ".join(f"{w}{i}" for w in WORDS) for i in range(12)]
    found = decontamination.contaminated(documents(spark, list(enumerate(texts))), items(spark, list(enumerate(texts))))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]


def test_short_items_and_scripts_without_blanks(spark):
    chinese = "春天的早晨老渔夫划着小船穿过安静的湖面去看望住在对岸的朋友"
    bench = items(spark, [(1, "Where do penguins sleep?"), (2, chinese), (3, "湖边小屋"), (4, "penguins")])
    docs = documents(spark, [(1, "Tell me: where do penguins sleep, and why?"), (2, f"他说{chinese}。"), (3, "我们住在湖边小屋里"),
                             (4, "Where penguins sleep do"), (5, "湖边的小屋"), (6, chinese[15:] + "后来" + chinese[:15])])
    found = {(r.doc_id, r.item_id, r.coverage) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (6, 2, 1.0)}


def test_decontamination_odd_rows(spark):
    docs, bench = documents(spark, ODD), items(spark, [(1, "plain words here and more of them"), (1, None)])
    assert decontamination.contaminated(docs, bench).count() == 0
    kept = decontamination.without_benchmark(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0


def test_known_secrets():
    made_up = "0123456789abcdef" * 2
    text = f"ü Token = '{made_up}' PASSWORD:short api_key=\"abcdefgh\" AKIA{'Q' * 12} AKIA{'Q' * 11}. token=secret:abcdefgh"
    found = [(kind, text[start:end]) for start, end, kind in secret_scan.known_secrets(text)]
    assert found == [("assign", f"Token = '{made_up}"), ("hex", made_up), ("assign", 'api_key="abcdefgh'),
                     ("access", f"AKIA{'Q' * 12}")]


def test_random_strings_are_told_from_written_ones(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_ones = ["".join(rng.choices(letters, k=40)) for _ in range(20)]  # made up, no real keys
    written = ["some_long_snake_case_identifier_v2", "path/to/some/module/file_name_2020", "internationalisation" * 2,
               "4111111111111111" * 2]
    text = " ".join(x for pair in zip(random_ones, written * 5) for x in pair)
    row = by_id(secret_scan.secrets_in(documents(spark, [(1, text)])))[1]
    assert {text[s.start:s.end] for s in row.random} == set(random_ones)


def test_random_values_after_an_equals_sign(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    values = ["".join(rng.choices(letters, k=40)) for _ in range(4)]  # made up, no real keys
    text = (f"AWS_SECRET_ACCESS_KEY={values[0]}\nhttps://files.example.com/a?sig={values[1]}&part=2 "
            f"https://files.example.com/b?part=2&sig={values[2]}== {values[3]}=on")
    row = by_id(secret_scan.secrets_in(documents(spark, [(1, text)])))[1]
    assert [text[s.start:s.end] for s in row.random] == [values[0], values[1], f"{values[2]}==", values[3]]


def test_uuids_are_no_secrets(spark):
    rng = random.Random(3)
    ids = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(200)]
    secret = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))  # made up
    text = " ".join([*ids, *(i.upper() for i in ids), f"/users/{ids[0]}/files", f"{ids[1]}/{secret}"])
    row = by_id(secret_scan.secrets_in(documents(spark, [(1, text)])))[1]
    assert row.known == [] and [text[s.start:s.end] for s in row.random] == [f"{ids[1]}/{secret}"]


def test_secrets_odd_rows(spark):
    docs = documents(spark, ODD)
    rows = secret_scan.secrets_in(docs).collect()
    assert len(rows) == len(ODD) and all(r.known == [] and r.random == [] for r in rows)
    assert secret_scan.secrets_in(docs.limit(0)).count() == 0


def test_licences(spark):
    mit = dict(KNOWN[:1])["MIT"]
    docs = documents(spark, [
        (1, "Copyright (c) 2020 Made Up\n\n" + mit.upper().replace(",", " ,")), (2, mit + " And more."),
        (3, "Some text.\n  licensed under the Apache Licence version 2.0!\nReleased under the MIT License."), (4, "MIT")])
    found = {(r.doc_id, r.licence, r.whole_text) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert found == {(1, "MIT", True), (3, "Apache-2.0", False), (3, "MIT", False)}


def test_licences_at_any_line_width(spark):
    texts = [(licence, text) for licence, text in FULL_TEXTS if licence in ("MIT", "BSD-3-Clause", "Apache-2.0", "MPL-2.0")]
    wrapped = [(licence, "\n\n".join(textwrap.fill(" ".join(part.split()), width, break_on_hyphens=False, break_long_words=False)
                                     for part in re.split(r"\n\s*\n", text)))
               for licence, text in texts for width in range(44, 121, 5)]
    docs = documents(spark, [(i, text) for i, (_, text) in enumerate(wrapped)])
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs, licences.known_licences(spark)).filter("whole_text").collect()}
    assert {(i, licence) for i, (licence, _) in enumerate(wrapped)} == found


def test_licences_within_other_text(spark):
    texts = dict(reversed(FULL_TEXTS[:12]))
    apache = "\n".join(f" * {line}".rstrip() for line in texts["Apache-2.0"].split("\n"))
    mit = texts["MIT"].split("\n\n")
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any "
           "later version.\n#\n# It comes without warranty.\n")
    docs = documents(spark, [
        (1, "The MIT License (MIT)\n\nCopyright (c) 2021 Made Up\n\n" + texts["MIT"]), (2, f"/*\n{apache}\n */\n\nint main();"),
        (3, gnu + "\nimport os"), (4, "# A tool\n\nIt does things.\n\n## License\n\n" + texts["MIT"] + "\n\nThanks!"),
        (5, "\n\n".join([mit[0], "Something else.", *mit[1:]])), (6, mit[0]), (6, "\n\n".join(["x", *mit[1:]]))])
    found = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert {(r.doc_id, r.licence, r.whole_text, r.passage) for r in found} == {
        (1, "MIT", False, True), (2, "Apache-2.0", False, True), (3, "GPL-2", False, True), (4, "MIT", False, True)}


def test_licences_odd_rows(spark):
    docs, known = documents(spark, ODD), licences.known_licences(spark)
    assert licences.find_licences(docs, known).count() == 0
    assert licences.find_licences(docs.limit(0), known).count() == 0


PEOPLE = ("Mrs. Anna Keller met Mr. Keller and Herr Jonas Weiß; госпожа Анна Петренко. Write to Anna.K@mail.example.com, "
          "ANNA.K@MAIL.EXAMPLE.COM or +1 (974) 555-3436, +1 974-555-3436. Card 4111 1111 1111 1111 or 4111111111111111, "
          "from 10.20.30.40. Version 1.2.3, year 2024.")


def test_surrogates_keep_type_format_and_identity(spark):
    docs = documents(spark, [(1, PEOPLE), (2, "again anna.k@mail.example.com"), (3, "clean")])
    got = by_id(surrogates.with_surrogates(docs, "key"))
    new = got[1].text
    for old in ("Anna", "Keller", "Weiß", "Петренко", "ANNA", "555-3436", "4111", "10.20.30.40"):
        assert old not in new
    form = (r"Mrs\. ([A-Z][a-z]+na) ([A-Z][a-z]+) met Mr\. ([A-Z][a-z]+) and Herr [A-Z][a-z]+n [A-Z][a-z]+; госпожа [А-Я][а-я]+на "
            r"[А-Я][а-я]+\. Write to (\S+@\S+\.com), (\S+) or (\+1 \(\d{3}\) \d{3}-\d{4}), (\+1 \d{3}-\d{3}-\d{4})\. "
            r"Card (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), from \d+\.\d+\.\d+\.\d+\. Version 1\.2\.3, year 2024\.")
    m = re.fullmatch(form, new)
    assert m, new
    assert m[2] == m[3] and m[4].upper() == m[5] and re.sub(r"\D", "", m[6]) == re.sub(r"\D", "", m[7])
    assert m[8].replace(" ", "") == m[9] and got[2].text == f"again {m[4]}"
    assert got[3].text == "clean" and got[3].n_entities == 0
    assert by_id(surrogates.with_surrogates(docs, "key"))[1].text == new
    assert by_id(surrogates.with_surrogates(docs, "other"))[1].text != new


def test_surrogates_for_names_of_many_parts(spark):
    people = ("Mr Juan Carlos Garcia, Mrs Mary J. Smith, Mr. J. Smith, Herr Ludwig van Beethoven, Mr John F Brown Jr. and "
              "Mr Garcia. He left.")  # made up
    new = by_id(surrogates.with_surrogates(documents(spark, [(1, people)]), "key"))[1].text
    m = re.fullmatch(r"Mr (\w+n) (\w+n) (\w+), Mrs (\w+na) ([A-Z])\. (\w+), Mr\. ([A-Z])\. (\w+), Herr (\w+n) van (\w+), "
                     r"Mr (\w+n) ([A-Z]) (\w+) Jr\. and Mr (\w+)\. He left\.", new)
    assert m, new
    assert m[3] == m[14] and m[6] == m[8] and m[5] == m[7] != "J"
    assert not set(re.findall(r"\w{3,}", people)) & set(m.groups())


def test_surrogates_for_phone_numbers_of_several_countries(spark):
    numbers = ["+33 6 12 34 56 78", "+49 89 12 34 56 78", "+49 (0)171 1234567", "(555) 123-4567", "555-123-4567",
               "06 12 34 56 78", "06.12.34.56.78", "030 1234567", "(089) 12 34 56 78", "0171/1234567"]  # made up
    others = ["01.02.2024 10:30", "2024-01-02", "0.123456789", "1 000 000", "3.14"]
    docs = documents(spark, [(i, f"Call {n}, please") for i, n in enumerate([*numbers, *others])])
    got = by_id(surrogates.with_surrogates(docs, "key"))
    for i, number in enumerate(numbers):
        new = re.fullmatch("Call (.*), please", got[i].text)[1]
        assert got[i].n_entities == 1 and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", number), (number, new)
        assert sum(a != b for a, b in zip(new, number)) > 3
    assert got[0].text.startswith("Call +33 ") and got[5].text.startswith("Call 0")
    assert [got[len(numbers) + i].text for i in range(len(others))] == [f"Call {n}, please" for n in others]


def test_surrogates_stay_distinct_in_a_small_space(spark):
    texts = [(i, f"{a}{b}@c.de") for i, (a, b) in enumerate((a, b) for a in "abcdefghijklmnop" for b in "abcdefghijklmnop")]
    new = {r.text for r in surrogates.with_surrogates(documents(spark, texts), "key").collect()}
    assert len(new) == len(texts) and not new & {t for _, t in texts}


def test_given_names_stay_distinct(spark):
    texts = [(i, f"Mr {a}{b}{c} Smith") for i, (a, b, c) in enumerate((a, b, c) for a in "ABCDEFGHIJ" for b in "aeiou" for c in "klmnrstx")]
    new = {r.text for r in surrogates.with_surrogates(documents(spark, texts), "key").collect()}
    assert len(new) == len(texts) > 256 and len({t.split()[-1] for t in new}) == 1


def test_surrogates_odd_rows(spark):
    docs = documents(spark, [*ODD, (None, "a.b@example.com"), (8, "x@example.com"), (8, "x@example.com")])
    rows = surrogates.with_surrogates(docs, "key").collect()
    assert len(rows) == len(ODD) + 3
    texts = {r.doc_id: r.text for r in rows}
    assert texts[1] is None and texts[2] == "" and texts[4] == "plain words here" and "x@" not in texts[8]
    assert surrogates.with_surrogates(docs.limit(0), "key").count() == 0


def test_full_space_of_numbers(spark):
    numbers = [f"+350{n:04d}" for n in range(6000)]  # made up: more than half of all numbers of this form
    table = surrogates.replacements(spark.createDataFrame([("phone", n[1:]) for n in numbers], "kind string, who string"),
                                    F.lit("key"))
    new = {r.who: r.new for r in table.collect()}
    assert len(new) == len(set(new.values())) == 6000
    assert all(b.startswith("350") and len(b) == 7 and a != b for a, b in new.items())


def test_possessives_and_other_titles(spark):
    # Made-up people for the test.
    text = "Mr Smith's car. Mr Smith left. MR Smith, Dr. Smith and Prof. Smith came."
    got = surrogates.with_surrogates(documents(spark, [(1, text)]), "key").first().text
    new = got.split()[1].split("'")[0]
    assert got == text.replace("Smith", new) and new != "Smith"
