"""Token counts, token files and packing against the tokenizers library used text by text."""

import json
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import lengths, packing

#: Made-up texts with every kind of character that normalisation or splitting treats specially.
TEXTS = [
    "A plain Line,\nand  another one's end.", "", None, "été ÉCOLE İstanbul ΣΣ 가", "tab\tand nbsp\r\n\x1cx",
    "<|endoftext|> in text <|startoftext|>", "x" * 30_000, "many words here " * 6_000, "中文 \U0001f600 12345 ª×", " lead and trail ", "same", "same",
]
SCHEMA = "doc_id long, text string, part string, length int"


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "own", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_sum_of_squares_places_each_piece_where_the_squares_become_smallest(sizes):
    number, offset = packing.place_by_squares(np.array(sizes, "int64"), 50)
    free = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        counts = lambda f: sum(list(f.values()).count(g) ** 2 for g in set(f.values()) - {0})
        results = {b: counts(free | {b: g - sizes[i]}) for b, g in free.items() if g >= sizes[i]}
        b = int(number[i])
        if results:
            assert results[b] == min(results.values())
        assert offset[i] == 50 - free.get(b, 50)
        free[b] = free.get(b, 50) - sizes[i]
