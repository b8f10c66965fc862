"""Ids and decoded texts against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from spanlake.llm import word_bpe

SIGNS = [*"abcABC019<ªŒſ× '.,-\t\n\x1c\x85 ́İΣς½éß中\U0001f600", "the", "tion", "'ll", "'S", "<|endoftext|>",
         "<|startoftext|>", "<|EndOfText|>", "<|"]


@pytest.fixture(scope="module")
def rules() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_library(rules):
    library, own, rng = Tokenizer.from_str(rules), word_bpe.WordEncoder(rules), random.Random(4)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += ["".join(rng.choices("abcdefgh", k=n)) for n in (1, 2, 3, 63, 64, 65, 20_000)] + ["a" * 30_000, "the " * 400_000]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in own.encode(t.encode() for t in texts)] == expected


def test_both_ways_of_merging_agree():
    pairs = [(0, 1), (1, 0), (2, 0), (2, 2), (3, 1), (0, 0)]
    merges = word_bpe.Merges(pairs, [2, 3, 4, 5, 6, 7], 8)
    rng = random.Random(2)
    words = [rng.choices((0, 1), k=16) for _ in range(500)]
    many = word_bpe.merged_side_by_side(word_bpe.np.array(words), merges)
    assert [[s for s in row if s >= 0] for row in many.tolist()] == [word_bpe.merged(w, merges.by_pair) for w in words]


def test_odd_rows(spark, rules):
    library = Tokenizer.from_str(rules)
    rows = [(1, None, 5), (2, "", 5), (3, " \n\t", 5), (4, "One <|endoftext|>two", 5), (4, "One <|endoftext|>two", 5), (None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted(((r.doc_id or 0), r.ids, r.decoded) for r in word_bpe.encode_texts(docs, rules).collect())
    expected = [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    assert got == sorted((r[0] or 0, ids, library.decode(ids, skip_special_tokens=False)) for r, ids in zip(rows, expected))
    assert word_bpe.encode_texts(docs.limit(0), rules).count() == 0


def test_each_text_is_encoded_once(spark, rules, capsys):
    docs = spark.createDataFrame([(1, "One two")], "doc_id long, text string")
    word_bpe.encode_texts(docs, rules).explain()
    calls = [line for line in capsys.readouterr().out.splitlines() if "EvalPython" in line]
    assert len(calls) == 1 and calls[0].count("(text#") == 1


def test_texts_of_any_ids(spark, rules):
    names = {i: piece for piece, i in Tokenizer.from_str(rules).get_vocab().items()}
    rows = [([320, 49407, 5],), (None,), ([],), ([-1, 320, None, 10**9],), ([10**9],)]
    got = spark.createDataFrame(rows, "ids array<int>").coalesce(1).select(word_bpe.decoded(word_bpe.F.col("ids"), rules)).collect()
    assert [r[0] for r in got] == [" ".join([names[320], names[49407], names[5]]), None, "", names[320], ""]
