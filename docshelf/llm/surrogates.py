"""Replacing personal data in texts by surrogates.

Each entity gets a keyed replacement of its own type and format.  Mentions of one entity, in any spelling and document,
get the same replacement, and no two entities share one.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions.json import once
from docshelf.llm.storage import id_and_text, read_documents, stored

FEMALE = "Mrs|MRS|Ms|MS|Miss|Madame|Mme|Frau|Señora|Sra|Госпожа|госпожа"
#: Titles that tell no gender are here too: their given names get endings as after "Mr".
MALE = "Mr|MR|Dr|DR|Prof|Monsieur|Herr|Señor|Sr|Господин|господин"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*(?<=[.][A-Za-z]{2,24})"
#: What can stand between two digits of a phone number.
GAP = r"\)?(?: / |[ \u00a0\u202f./\u2010-\u2013-])?\(?"
#: Numbers with a country code have 15 digits at most; those of +1 and +7 have eleven, so a number after them isn't theirs.
PHONE = rf"(?<![\w+])\+(?:[17](?:{GAP}[0-9]){{10}}|[0-9](?:{GAP}[0-9]){{6,14}})(?!\w)"
#: National numbers: three, three and four digits, or a leading zero and nine digits or more that don't begin with a date.
NATIONAL = (r"(?<![\w+]|[0-9][ .,/-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])"
            r"|0[1-9](?:[ \u00a0\u202f.-][0-9]{2}){4}"
            r"|(?!0[0-9][./-][0-9]{1,2}[./-][0-9]{4}(?![0-9]))"
            rf"(?=\(?0(?:{GAP}[0-9]){{8,14}}(?!\w))\(?0[0-9]{{1,5}}(?:\) ?| ?[/-] ?|[ \u00a0\u202f.])[0-9](?:{GAP}[0-9])*+)(?!\w)")
#: Digits that a phone number keeps: its country code, or the zero before an area code.
CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?!\w|\.[0-9])"
CARD = r"(?<!\w)[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?!\w)"
SOCIAL = r"(?<!\w)[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w)"
#: Initials, and small words within a name, both before another name.
MINOR = (r"(?:(?:\p{Lu}\.?(?:-?\p{Lu}\.)*|(?:van|von|vom|zu|zur|zum|de|del|della|di|da|dos|du|af|av|bin|ibn)"
         r"(?: (?:der|den|dem|la|las|los|le|het|ter|ten))?) )*+")
NAME = rf"{MINOR}(?:\p{{L}}['’])?\p{{Lu}}(?:[\p{{L}}\p{{M}}-]|'(?!s\b))+"
#: What tells a given name from initials and small words.
GIVEN = r"\p{Lu}[\p{L}\p{M}'-]*\p{L}$"
#: A title and any number of names, of which the last is the surname.
PERSON = (rf"(?<!\w)(?:{FEMALE}|{MALE})\.? {NAME}"
          rf"(?: (?!(?:{FEMALE}|{MALE}|Jr|II|III|IV)\b){NAME})*+")
ENTITY = f"(?U:{PERSON})|{EMAIL}|{PHONE}|{SOCIAL}|{CARD}|{ADDRESS}|{NATIONAL}"

#: Kinds whose identity is a sequence of digits.
NUMBERS = ["phone", "national", "card", "social"]

#: Syllables of invented names, one for each hexadecimal digit, by script.
SYLLABLES = {
    "latin": "ba ke lo mi nu ra se to vi da fe go li ma no ru".split(),
    "cyrillic": "ба ке ло ми ну ра се то ви да фе го ли ма но ру".split(),
}
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}


def has_entities(text: Column) -> Column:
    """Whether a text holds personal data.  Few texts have the signs that every entity needs, which are quickly found."""
    signs = text.rlike("[0-9@]")
    for title in f"{FEMALE}|{MALE}".split("|"):
        signs = signs | text.contains(title)
    return F.when(signs, text.rlike(ENTITY)).otherwise(F.lit(False))


def kind_of(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.startswith("+"), "phone")
            .when(value.rlike(r"^\p{L}"), "person").when(value.rlike(r"^[0-9]{3}-[0-9]{2}-"), "social")
            .when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "address").when(value.rlike(f"^{CARD}$"), "card").otherwise("national"))


def identity(kind: Column, value: Column) -> Column:
    """What all spellings of an entity have in common: digits, the lower-case address, or the lower-case surname."""
    return (F.when(kind.isin(NUMBERS), F.regexp_replace(value, "[^0-9]", ""))
            .when(kind == "person", F.concat(F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic ").otherwise("latin "),
                                             F.lower(F.regexp_extract(value, r"(\S+)$", 1))))
            .otherwise(F.lower(value)))


def moved_initials(key: str) -> tuple[str, str]:
    """Capital letters, and the letter of the same alphabet for each: never the same one, and none for two."""
    old, new = "", ""
    for first, last in ((0x41, 0x5A), (0xC0, 0xDE), (0x100, 0x17F), (0x370, 0x3FF), (0x400, 0x42F)):
        letters = sorted(filter(str.isupper, map(chr, range(first, last + 1))),
                         key=lambda letter: hashlib.sha256(f"{key}\x1finitial\x1f{letter}".encode()).digest())
        old, new = old + "".join(letters), new + "".join(letters[1:] + letters[:1])
    return old, new


def given_name(value: Column, word: Column) -> Column:
    """Identity of a given name in a person's mention: script, gender by the title, and the name in lower case."""
    return F.concat(F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic ").otherwise("latin "),
                    F.when(value.rlike(rf"^(?:{FEMALE})\b"), "f ").otherwise("m "), F.lower(word))


def identities(kind: Column, value: Column, who: Column) -> Column:
    """``kind, who`` of all that gets a replacement in a mention: the entity, and the given names of a person."""
    words = F.split(value, " ")
    names = F.filter(F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0))), lambda word: word.rlike(GIVEN))
    given = F.transform(names, lambda word: F.struct(F.lit("given").alias("kind"), given_name(value, word).alias("who")))
    own = F.array(F.struct(kind.alias("kind"), who.alias("who")))
    return F.when(kind == "person", F.array_distinct(F.concat(own, given))).otherwise(own)


def _name(digits: Column, script: str, syllables: Column | int, ending: str = "") -> Column:
    parts = F.transform(F.sequence(F.lit(1), F.lit(syllables) if isinstance(syllables, int) else syllables),
                        lambda i: F.get(F.array(*map(F.lit, SYLLABLES[script])),
                                        F.conv(F.substr(digits, i, F.lit(1)), 16, 10).cast("int")))
    return F.initcap(F.concat(F.array_join(parts, ""), F.lit(ending)))


def moved_number(key: Column, kind: Column, head: Column, tail: Column) -> Column:
    """``head`` with other digits after it than ``tail``: a keyed permutation of all numbers of this form.

    Each half of the digits is moved on by a hash of the other one; the second half always changes.
    """
    def moved(half: Column, by: Column, least: int) -> Column:
        size = F.pow(F.lit(10), F.length(half)).cast("long")
        step = F.conv(F.substring(F.sha2(F.concat_ws("\x1f", key, kind, head, F.length(half), by), 256), 1, 15), 16, 10)
        step = F.pmod(step.cast("long"), size - least) + least
        return F.lpad(F.pmod(half.cast("long") + step, size).cast("string"), F.length(half), "0")

    first = F.floor(F.length(tail) / 2).cast("int")
    left, right = F.substr(tail, F.lit(1), first), F.substr(tail, first + 1)
    return F.when(first > 0, once(moved(left, right, 0), lambda new: F.concat(head, new, moved(right, new, 1)))).otherwise(
        F.concat(head, moved(tail, F.lit(""), 1)))


def replacement(key: Column, kind: Column, who: Column, attempt: Column) -> Column:
    """A keyed replacement for an identity; every attempt gives another one, from a space that grows in the end."""
    hashed = F.sha2(F.concat_ws("\x1f", key, kind, who, attempt), 512)
    digits = F.translate(hashed, "abcdef", "012345")
    code = F.length(F.when(kind == "phone", F.regexp_extract(who, CODE, 0))
                    .when(kind == "national", F.regexp_extract(who, "^0?", 0)).otherwise(""))
    letters = F.translate(hashed, "0123456789", "ghijklmnop")
    stem = F.length(F.regexp_extract(who, r"^(.*)\.", 1))

    def letter(i: Column) -> Column:
        old, at = F.substr(who, i, F.lit(1)), (i - 1) % 128 + 1
        return (F.when(i > stem, old).when(old.rlike("[a-z]"), F.substr(letters, at, F.lit(1)))
                .when(old.rlike("[0-9]"), F.substr(digits, at, F.lit(1))).otherwise(old))

    email = F.concat(F.when(attempt > 3, F.substr(letters, F.lit(100), attempt)).otherwise(""),
                     F.array_join(F.transform(F.sequence(F.lit(1), F.length(who)), letter), ""))
    given = F.coalesce(*[
        F.when(who.startswith(f"{script} {gender} "),
               F.concat(F.lit(f"{script} {gender} "), F.lower(_name(hashed, script, attempt + 3, ending))))
        for (script, gender), ending in ENDINGS.items()])
    octets = [F.conv(F.substring(hashed, i, 2), 16, 10) for i in (1, 3, 5, 7)]
    return (F.when(kind == "email", email).when(kind == "given", given).when(kind == "address", F.concat_ws(".", *octets))
            .when(kind.isin(NUMBERS), moved_number(key, kind, F.substr(who, F.lit(1), code), F.substr(who, code + 1)))
            .when(kind == "person", F.when(who.startswith("latin"), F.concat(F.lit("latin "), F.lower(_name(hashed, "latin", attempt + 3))))
                  .otherwise(F.concat(F.lit("cyrillic "), F.lower(_name(hashed, "cyrillic", attempt + 3))))))


def spelled(key: str, kind: Column, value: Column, names: Column) -> Column:
    """A mention with its new identities (a map by the old ones) in its own format: separators, case, title, initials."""
    new = F.element_at(names, identity(kind, value))

    def character(i: Column) -> Column:
        digit = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
        old = F.substr(value, i, F.lit(1))
        return F.when(old.rlike("[0-9]"), F.substr(new, digit, F.lit(1))).otherwise(old)

    number = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")
    words = F.split(value, " ")

    def word(old: Column, i: Column) -> Column:
        first = F.initcap(F.regexp_extract(F.element_at(names, given_name(value, old)), r"(\S+)$", 1))
        return (F.when(i == 0, old).when(i == F.size(words) - 1, F.initcap(F.regexp_extract(new, r"(\S+)$", 1)))
                .when(old.rlike(GIVEN), first).otherwise(F.translate(old, *moved_initials(key))))

    person = F.array_join(F.transform(words, word), " ")
    return (F.when(kind.isin(NUMBERS), number).when(kind == "person", person)
            .when(value == F.upper(value), F.upper(new)).otherwise(new))


def replacements(entities: DataFrame, key: Column) -> DataFrame:
    """``kind, who, new`` for the distinct ``entities(kind, who)``: one replacement each, and none of them shared.

    Numbers are permuted among all of their form, which can't clash; a replacement may be another one's real number, since
    a form may have no others.  Of other identities whose replacements clash with each other or a real one, the first keeps
    its own and the others try again, until none clash.
    """
    entities = stored(entities.distinct(), "surrogates")
    numbers = entities.filter(F.col("kind").isin(NUMBERS))
    numbers = numbers.withColumn("new", replacement(key, F.col("kind"), F.col("who"), F.lit(0)))
    known = entities.filter(~F.col("kind").isin(NUMBERS))
    table = known.withColumn("attempt", F.lit(0))
    while True:
        table = stored(table.withColumn("new", replacement(key, F.col("kind"), F.col("who"), F.col("attempt"))),
                       "surrogates")
        owners = table.groupBy("kind", "new").agg(F.min(F.struct(-F.col("attempt"), "who")).getField("who").alias("owner"))
        real = known.select("kind", F.col("who").alias("new"), F.lit(True).alias("real"))
        checked = table.join(owners, ["kind", "new"]).join(real, ["kind", "new"], "left")
        clash = F.col("real").isNotNull() | (F.col("owner") != F.col("who"))
        if checked.filter(clash).isEmpty():
            return table.drop("attempt").unionByName(numbers)
        table = checked.select("kind", "who", (F.col("attempt") + clash.cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, text, n_entities`` for every document, with surrogates for the personal data in its text.

    Found are e-mail addresses, phone numbers with a country code or in national form with separators, card and social
    security numbers, IPv4 addresses and names after a title.  Whoever has ``key`` can make the same replacements again.  Texts without personal data don't
    leave their task.

    Null texts stay null and empty ones empty, with no entity.  Null and repeated ids are kept as they are.  An empty
    table gives an empty result.
    """
    secret, docs = F.lit(key), id_and_text(docs, id_col, text_col)
    found = docs.filter(has_entities(F.col("text"))).withColumn("values", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    mentions = found.select("doc_id", F.explode(F.array_distinct("values")).alias("value")).withColumn(
        "kind", kind_of(F.col("value"))).withColumn("who", identity(F.col("kind"), F.col("value")))
    mentions = stored(mentions.distinct(), "surrogates")
    parts = mentions.select("value", "kind", "who").distinct().select(
        "value", F.inline(identities(F.col("kind"), F.col("value"), F.col("who"))))
    new = spelled(key, kind_of(F.col("value")), F.col("value"), F.col("names"))
    table = parts.join(replacements(parts.select("kind", "who"), secret), ["kind", "who"]).groupBy("value").agg(
        F.map_from_entries(F.collect_list(F.struct("who", "new"))).alias("names")).select("value", new.alias("new"))
    by_doc = mentions.join(table, "value").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("names")).withColumnRenamed("doc_id", "of_doc")
    between = F.split("text", ENTITY, -1)
    text = F.array_join(F.zip_with(between, "values", lambda part, value: F.concat(
        part, F.coalesce(F.element_at("names", value), F.lit("")))), "")
    changed = found.join(by_doc, F.col("doc_id").eqNullSafe(F.col("of_doc"))).select(
        "doc_id", text.alias("text"), F.size("values").alias("n_entities"))
    clean = docs.filter(~has_entities(F.col("text"))).withColumn("n_entities", F.lit(0))
    return clean.unionByName(changed)


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in ``docshelf.surrogates.key`` or a new one."""
    key = spark.conf.get("docshelf.surrogates.key", "") or secrets.token_hex(32)
    return with_surrogates(read_documents(spark, tables), key)
