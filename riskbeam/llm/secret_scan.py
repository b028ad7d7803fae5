"""Finding passwords, tokens and keys in texts.

Known shapes are found by pattern: assignments to names such as ``password``, access key ids and long hex
strings. Others give themselves away by novelty: a long string near a sensitive word is compressed with
zstandard, primed with the text around it and with common identifiers. Names and repeated values shrink to a
few bytes, random secrets don't.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents

#: Pattern, shortest accepted value and the group that holds the value, by kind; results list kinds in this order.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)"""), 12, 1),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18, 0),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16, 0),
}
NOVEL = "novel"
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
SENSITIVE = re.compile(r"(?ai)key|auth|bearer|credential|passw|pwd|secret|token|private|signature")
CONTEXT_CHARS = 40
SURROUNDING_CHARS = 2_000
#: Compressed bytes per character from which a string counts as random.
NOVELTY = 0.7
#: Identifiers of everyday code that prime the compressor.
IDENTIFIERS = ("access_key account_id authorization application_name client_id client_secret configuration "
               "connection_string content_type created_at database_url description environment_variable "
               "private_key public_key refresh_token request_id response_type session_id signature_version "
               "transaction_id updated_at user_agent username abcdefghijklmnopqrstuvwxyz0123456789 "
               "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def novelty(candidate: str, surroundings: str) -> float:
    """Bytes that the candidate adds, per character, to a stream that has just held its surroundings."""
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + surroundings).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_dict_id=False)
    return (len(packer.compress(candidate.encode())) - len(packer.compress(b""))) / len(candidate)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind. Null and empty texts hold none."""
    text = text or ""
    found = []
    lowered = text.lower()
    for order, (kind, (pattern, shortest, group)) in enumerate(PATTERNS.items()):
        if kind == "assign" and not any(name in lowered for name in ASSIGNED_NAMES):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= shortest]
    known = sorted((start, end) for start, _, end, _ in found)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start):
            continue
        if not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])) or any(a < end and start < b for a, b in known):
            continue
        around = text[max(0, start - SURROUNDING_CHARS):start] + text[end:end + SURROUNDING_CHARS]
        if novelty(m[0], around) >= NOVELTY:
            found.append((start, len(PATTERNS), end, NOVEL))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every document, without secrets an empty array. Repeated rows and null ids stay."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts],
                         dtype=object)

    return docs.select("doc_id", spans("text").alias("secrets"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != NOVEL)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
