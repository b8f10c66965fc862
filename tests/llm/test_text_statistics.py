"""Statistics of a large batch of texts: right for each text, in little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from spanlake.llm import quality


def test_memory_is_bounded_for_a_large_batch():
    text = "Some words, Some words | of 12 texts.\n"
    texts = pa.array([text * (i % 60) if i % 7 else None for i in range(12_000)])
    tracemalloc.start()
    try:
        got = quality.text_statistics.func(texts)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < 60e6
    few = [0, 1, 59, 60, 5_001, 11_999]
    alone = [quality.statistics(texts[i:i + 1]) for i in few]
    assert np.array_equal([got[i].as_py() for i in few], [[s[name][0] for name in quality.STATISTICS] for s in alone])
    assert len(got) == len(texts) and len(quality.text_statistics.func(texts[:0])) == 0
