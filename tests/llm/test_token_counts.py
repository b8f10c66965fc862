"""Token counts against a search over all splits."""

from __future__ import annotations

import random

import pyarrow as pa

from spanlake.llm.token_counts import Vocabulary, count_tokens, text_counts


def brute_force(word: bytes, pieces: dict[bytes, float], words: Vocabulary) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + words.byte[word[end - 1]], best[end - 1][1] + 1)]
        for n in range(2, end + 1):
            if word[end - n:end] in pieces:
                options.append((best[end - n][0] + pieces[word[end - n:end]], best[end - n][1] + 1))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def made_up_pieces(seed: int) -> dict[bytes, float]:
    rng = random.Random(seed)
    return {"".join(rng.choices(" abé", k=rng.randint(1, 5))).encode(): -rng.uniform(1, 9) for _ in range(80)}


def test_counts_equal_the_best_split():
    rng = random.Random(5)
    pieces = made_up_pieces(1)
    words = Vocabulary(pieces)
    texts = [" ".join("".join(rng.choices("abéA", k=rng.randint(1, 12))) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    expected = [sum(brute_force(b" " + w.encode(), pieces, words) for w in t.split()) for t in texts]
    assert text_counts(pa.array(texts), words).tolist() == expected


def test_white_space_counts():
    # A piece that ends in a carriage return, runs of spaces, and line breaks and tabs that only single bytes cover.
    pieces = {b" ab": -1.0, b"ab": -2.0, b"  ": -1.5, b"    ": -1.8, b";\r": -1.0, b" ": -2.0, b";": -2.5}
    words = Vocabulary(pieces)
    rng = random.Random(8)
    texts = ["ab\n\n\tab", "    ab;\r\n    ab", "\n", " ", "ab  \n"]
    texts += ["".join(rng.choices(["ab", ";", "\r", "\n", "\t", " ", "  ", "é"], k=rng.randint(1, 30))) for _ in range(80)]
    assert text_counts(pa.array(texts), words).tolist() == [brute_force(b" " + t.encode(), pieces, words) for t in texts]
    assert text_counts(pa.array(texts[:3]), words).tolist() == [5, 6, 2]


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "ab", "x"), (4, "ab", "x"), (None, "ab", "x"), (5, "\tab " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(((r.doc_id or 0), r.n_tokens) for r in count_tokens(docs, {b" ab": -1.0}).collect())
    assert got == [(0, 1), (1, 0), (2, 0), (3, 4), (4, 1), (4, 1), (5, 20_001)]
    assert count_tokens(docs.limit(0), {b"a": -1.0}).collect() == []
