"""License notices in texts.

Windows of two neighbouring word shingles run over every text, each overlapping the next. A window has one
MinHash value per band, and a text is compared with a notice when any value of its windows is one of the notice's.
The bands are many enough that even a notice of one single shingle is found with a chance of 99.6%, and longer
ones practically always. Then the notice's exact shingles are looked up in the text, and only notices that are
really there are reported. Licenses quote each other, so one is left out where another explains all that it matched
and more.

Whole license texts lie in ``license_texts``, named by SPDX identifier.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents, words

SHINGLE_WORDS = 5
#: A lone shingle lies in two windows and is the least of neither with a chance of 1/3: 1 - 3 ** -5 = 0.996.
BANDS = 5
CONTAINMENT = 0.8
#: Band values of all notices up to which they are looked up in each text's array; beyond it, by a join.
LOOKUP_VALUES = 20_000

#: Windows of a long notice that are looked for, evenly spaced; a text that holds most of it holds most of them.
NOTICE_WINDOWS = 16
TEXTS = Path(__file__).parent / "license_texts"

GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as "
              "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
              "version")
#: Notices as projects print them, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", GNU_HEADER.format("program", "General Public", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _shingles(word_array: Column) -> Column:
    """Hashes of all shingles of an array of words; none if it is shorter than one."""
    spots = F.when(F.size(word_array) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(word_array) - SHINGLE_WORDS))
    return F.transform(F.coalesce(spots, F.array().cast("array<int>")), lambda i: F.xxhash64(
        *[F.get(word_array, i + k) for k in range(SHINGLE_WORDS)]))


def _bands(shingles: str, step: Column | None = None) -> Column:
    """MinHash values of all windows of two shingles, or one in ``step``, for every band. XOR with a mask permutes them."""
    def minima(mask: int) -> Column:
        def least(h: Column, i: Column) -> Column:
            following = F.coalesce(F.get(F.col(shingles), i + 1), h)
            return F.least(h.bitwiseXOR(F.lit(mask)), following.bitwiseXOR(F.lit(mask)))
        values = F.transform(shingles, least)
        return values if step is None else F.filter(values, lambda _, i: i % step == 0)

    return F.array_distinct(F.flatten(F.array(*[minima((0x9E3779B97F4A7C15 * (b + 1)) % 2**63) for b in range(BANDS)])))


def find_licenses(docs: DataFrame, notices: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment, word_pos): each license that a document names, and where.

    ``notices`` has ``license`` and ``text``. ``containment`` is the share of the notice's five-word shingles that
    the text holds. A license whose matches are all part of another's, which has more, is not reported: the notice of
    one GPL version is nearly that of the next. Texts and notices under five words hold no shingle and match nothing. Repeated
    rows give one result.
    """
    # Written, as a filter on the shingles would otherwise split the text anew for each of them.
    known = notices.where("text is not null").select("license", words(F.col("text")).alias("words")).checkpoint()
    known = known.select("license", _shingles(F.col("words")).alias("notice")).where(F.size("notice") > 0).distinct()
    values = known.select("license", "notice", F.explode(_bands(
        "notice", F.ceil(F.size("notice") / NOTICE_WINDOWS))).alias("band")).checkpoint()
    texts = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", _shingles(F.col("words")).alias("shingles"))
    bands = _bands("shingles")
    if values.count() <= LOOKUP_VALUES:
        wanted = [r["band"] for r in values.select("band").distinct().collect()]
        bands = F.array_intersect(bands, F.lit(wanted) if wanted else F.array().cast("array<bigint>"))
    hits = texts.select("doc_id", "shingles", F.explode(bands).alias("band")).join(values, "band")
    shared = F.array_intersect("notice", "shingles")
    checked = hits.select("doc_id", "license", (F.size(shared) / F.size(F.array_distinct("notice"))).alias("containment"),
                          (F.array_position("shingles", F.get(shared, 0)) - 1).alias("word_pos"), shared.alias("shared"))
    found = checked.where(F.col("containment") >= containment).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("word_pos").alias("word_pos"),
        F.array_distinct(F.flatten(F.collect_set("shared"))).alias("shared"))
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "containment", "word_pos", "shared")).alias("all"))

    def explained(one: Column) -> Column:
        return F.exists("all", lambda other: (F.size(other["shared"]) > F.size(one["shared"])) & (
            F.size(F.array_except(one["shared"], other["shared"])) == 0))

    return found.select("doc_id", F.explode(F.filter("all", lambda one: ~explained(one))).alias("l")).select(
        "doc_id", "l.license", "l.containment", "l.word_pos")


def known_notices(spark: SparkSession) -> DataFrame:
    """(license, text): short notices and whole license texts."""
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "license string, text string")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that the corpus names, one row per document and license."""
    return find_licenses(read_documents(spark, tables_dir), known_notices(spark))
