"""Token links and groups against plain loops, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spanlake.llm import alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FILES[0]), encoding="utf-8") as a, open(os.path.join(folder, FILES[1]), "rb") as b:
        return a.read(), b.read()


def cut(total: int, rng: random.Random) -> list[int]:
    ends = sorted(rng.sample(range(1, total), rng.randint(0, total - 1))) + [total]
    return [b - a for a, b in zip([0, *ends], ends)]


def test_links_equal_plain_loops():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [cut(20, rng) for _ in range(2)]
        (a, b), (a_ends, b_ends) = sizes, [list(accumulate(s)) for s in sizes]
        common = sorted(set(a_ends) & set(b_ends))
        pairs = list(product(range(len(a)), range(len(b))))
        expected = {
            "ends": [(i, j) for i, j in pairs if a_ends[i] == b_ends[j]],
            "overlap": [(i, j) for i, j in pairs if max(a_ends[i] - a[i], b_ends[j] - b[j]) < min(a_ends[i], b_ends[j])],
            "group": [(i, j) for i, j in pairs if np.searchsorted(common, a_ends[i]) == np.searchsorted(common, b_ends[j])]}
        for kind, links in expected.items():
            a_sizes, b_sizes, i, j = alignment.aligned(np.array(a), np.array(b), kind)
            assert list(zip(i.tolist(), j.tolist())) == links
            assert a_sizes.tolist() == np.bincount(np.searchsorted(common, a_ends)).tolist()
            assert b_sizes.tolist() == np.bincount(np.searchsorted(common, b_ends)).tolist()


def token_ids(groups: str, side: int) -> list[int]:
    return [int(i) for g in groups.split(";") for i in g.split("|")[side].split(",")]


def test_long_texts_are_cut_where_no_token_goes_on(files):
    a, b = alignment.byte_level(files[0]), alignment.pieces(files[1])
    text = "".join(random.Random(1).choices(["word", "Über", " ", "  ", "\n", ".", "7", " ja"], k=200_000))
    n_a, n_b, _, groups, _ = alignment.align_text(text, a, b)
    ids = Tokenizer.from_str(files[0]).encode(" " + text, add_special_tokens=False).ids
    assert token_ids(groups, 0) == ids and n_a == len(ids)
    assert token_ids(groups, 1) == sentencepiece.SentencePieceProcessor(model_proto=files[1]).encode(text)


def test_odd_rows(spark, files):
    a, b = alignment.byte_level(files[0]), alignment.pieces(files[1])
    texts = ["Straße <|endoftext|> und so", "the 'unaligned' tokenization", "a▁b", None, "", " ", "the", "the"]
    docs = spark.createDataFrame([(i if i != 7 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    rows = {r.doc_id: r for r in alignment.align(docs, *files).collect()}
    assert len(rows) == 8 and all(rows[i].n_a == 0 and rows[i].groups == "" and not rows[i].links for i in (2, 3, 4))
    counts = Counter(link for r in rows.values() for link in r.links)
    best = {link & 0xFFFFFFFF: max(n for other, n in counts.items() if (other ^ link) & 0xFFFFFFFF == 0) for link in counts}
    for i in (0, 1, 5, 6, None):
        ends = [[], []]
        for side, tokens in enumerate((a, b)):
            ids = token_ids(rows[i].groups, side)
            assert b"".join(tokens.texts[t] for t in ids) == f" {texts[7 if i is None else i]}".encode()
            ends[side] = dict(zip(accumulate(len(tokens.texts[t]) for t in ids), ids))
        assert rows[i].links == [t << 32 | ends[1][at] for at, t in ends[0].items() if at in ends[1]] and len(rows[i].links) == rows[i].n_groups
    got = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.with_counts(alignment.align(docs, *files)).collect()}
    assert got == {i: (sum(counts[x] == best[x & 0xFFFFFFFF] for x in r.links), sum(counts[x] for x in r.links)) for i, r in rows.items()}
    assert alignment.with_counts(alignment.align(docs.limit(0), *files)).count() == 0
