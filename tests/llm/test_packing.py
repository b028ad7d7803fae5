"""Tokens and places of packed documents, against the tokenizer itself and best fit by hand."""

from __future__ import annotations

import bisect
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskbeam.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "Don't they'LL?!", "naïve  Café́ ß İstanbul", "a<|endoftext|>b WORD<|endoftext|>", "x\ty\r\nz\x0b\x1c1,234.5",
       "end...'s", "Σίσυφος ΟΔΟΣ", "日本語   text", "it's 'tis (yes), no_way a-b", "é ́x", "KK"]


@needs_vocabulary
def test_ids_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    encode = packing.text_encoder(tokenizer.to_str())
    for text in [*ODD, " ".join(ODD)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    docs = spark.createDataFrame([(1, None, 5), (2, "one two three four five", 6), (2, "one", 7)], "doc_id long, text string, length int")
    got = sorted((r["doc_id"], r["piece"], r["start"], r["length"], len(r["ids"])) for r in
                 packing.token_pieces(docs, tokenizer.to_str(), 4).collect())
    assert got == [(1, 0, 0, 1, 4), (2, 0, 0, 2, 8), (2, 0, 0, 4, 16), (2, 1, 4, 2, 8)]


def by_hand(lengths, size):
    gaps, opened = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, n)
        room = gaps.pop(at) if at < len(gaps) else size
        opened += room == size
        bisect.insort(gaps, room - n)
    return opened


@pytest.mark.parametrize("kind", ["mixed", "equal", "tiny", "whole", "none"])
def test_places_fit_and_few_sequences_are_open(spark, kind):
    draw = random.Random(5)
    lengths = {"mixed": [min(100, int(draw.expovariate(0.03)) + 1) for _ in range(1500)], "equal": [34] * 300,
               "tiny": [draw.randint(1, 4) for _ in range(1000)], "whole": [100] * 5, "none": []}[kind]
    table = spark.createDataFrame([(7 * i, n) for i, n in enumerate(lengths)], "item long, length long")
    places = {r["item"]: (r["sequence_id"], r["offset"]) for r in packing.best_fit(table, 100).collect()}
    assert places.keys() == {7 * i for i in range(len(lengths))}
    ends = {}
    for (sequence, offset), n in sorted((places[7 * i], n) for i, n in enumerate(lengths)):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + n
    assert all(end <= 100 for end in ends.values())
    assert len(ends) <= by_hand(lengths, 100) * 1.01 + 1
