"""Links and components don't depend on the order in which rows arrive, nor on how often links are computed."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from spanlake.llm.components import components
from spanlake.llm.near_copies import Likeness, join_cell, near_copies
from spanlake.llm.runs import packed_keys
from spanlake.llm.words import word_hashes


def test_links_that_differ_when_computed_again(spark):
    def stars(batches):
        """Groups of ten ids; each group is linked through a member chosen anew at every run."""
        for batch in batches:
            for group in batch.column(0).to_pylist():
                centre = os.urandom(1)[0] % 10
                yield pa.RecordBatch.from_pydict({"a": [10 * group + i for i in range(10) if i != centre],
                                                  "b": [10 * group + centre] * 9})

    found = components(spark.range(50).mapInArrow(stars, "a long, b long")).collect()
    assert sorted((r.node, r.label) for r in found) == [(i, i - i % 10) for i in range(500)]


def test_links_are_the_same_in_any_row_order():
    sets = [np.arange(100 * (i // 8), 100 * (i // 8) + 60 + i % 8, dtype=np.uint64) for i in range(40)]
    table = pa.table({"node": np.arange(40), "shingles": [packed_keys(s) for s in sets]})
    links = {tuple(map(tuple, np.column_stack(join_cell(Likeness())(table.take(order).combine_chunks()).sort_by("a").columns).tolist()))
             for order in (np.random.default_rng(i).permutation(40) for i in range(5))}
    assert links == {tuple((i, i - i % 8) for i in range(40))}


@pytest.fixture()
def patterns() -> tuple[str, str]:
    """Two made-up long words of the Thue-Morse pattern, each with the letters of the other."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_long_patterned_words_differ(spark, patterns):
    one, other = patterns
    hashes, _, _ = word_hashes(np.frombuffer(f"{one} {other} {one.upper()}\n".encode(), dtype=np.uint8))
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]
    rows = [(1, one), (2, other), (3, f"{one} x y z {other} x y z")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), Likeness(4, 85)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1), (2, 1, 2), (3, 5, 3)]
