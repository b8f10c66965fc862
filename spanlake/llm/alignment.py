"""Align the tokens that two tokenizers make of the same texts, and count which tokens stand for each other.

The tokens of a text and its bytes form an incidence matrix, held as compressed sparse rows.  With A for one
tokenizer and B for the other, the product A·Bᵀ has an entry for each two tokens that share bytes.  Where such two tokens also end
together, both tokenizers agree on a cut; the cuts divide a text into groups.  The product of the matrices of
tokens and groups, in the same way, links all tokens of a group.

A is a byte-level tokenizer (content of its ``tokenizers`` JSON file) and reads a space before each text; B is a sentencepiece model
(its bytes), which puts that space there itself.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.session import scratch_path
from spanlake.sources.tables import read_table

STRETCH = 1 << 17        # characters of a long text that are aligned at a time
WORD_END = re.compile(r"(?<=\S)(?= )")

# How byte-level tokenizers cut a text before they merge bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LINKS = ("ends", "overlap", "group")


class Rows(NamedTuple):
    """A sparse 0/1 matrix: row i has its entries in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the entries of ``left`` times ``right``, in order.

    Row by row (Gustavson): each entry of a left row calls up one row of ``right``, and equal columns add up.
    """
    first = right.starts[left.columns]
    count = right.starts[left.columns + 1] - first
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), count)
    called = np.arange(len(row)) + np.repeat(first - np.cumsum(count) + count, count)
    column = right.columns[called]
    key = row * (int(right.columns.max(initial=0)) + 1) + column
    step = np.diff(key, prepend=-1)
    if (step < 0).any():
        order = np.argsort(key, kind="stable")
        row, column, step = row[order], column[order], np.diff(key[order], prepend=-1)
    at = np.flatnonzero(step)
    return row[at], column[at], np.diff(at, append=len(key))


def spans(sizes: np.ndarray) -> Rows:
    """Neighbouring runs of ``sizes`` columns each, as the rows of a matrix."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(starts, np.arange(starts[-1]))


def members(sizes: np.ndarray) -> Rows:
    """The same matrix with rows and columns exchanged: which run each column belongs to."""
    return Rows(np.arange(int(sizes.sum()) + 1), np.repeat(np.arange(len(sizes)), sizes))


def aligned(a_bytes: np.ndarray, b_bytes: np.ndarray, links: str = "ends") -> tuple[np.ndarray, ...]:
    """Tokens of A and of B in each group, and the positions of linked tokens, from the byte lengths of both rows of tokens.

    ``links``: "ends" for tokens that end together, "overlap" for those that share bytes, "group" for all of a group.  The
    last grows with the square of a group's tokens.
    """
    a, b, _ = product(spans(a_bytes), members(b_bytes))
    together = np.cumsum(a_bytes)[a] == np.cumsum(b_bytes)[b]
    a_sizes, b_sizes = np.diff(a[together], prepend=-1), np.diff(b[together], prepend=-1)
    if links == "ends":
        a, b = a[together], b[together]
    elif links == "group":
        a, b, _ = product(members(a_sizes), spans(b_sizes))
    return a_sizes, b_sizes, a, b


class Tokens(NamedTuple):
    """A tokenizer: ``encode`` takes a text that begins with a space; ``texts`` and ``lengths`` tell the bytes of each id.

    ``names`` has each id as text with a comma after it, and ``last`` with the sign that ends a group's tokens.
    """

    encode: Callable[[str], list[int]]
    texts: list[bytes]
    lengths: np.ndarray
    names: np.ndarray
    last: np.ndarray


def _tokens(encode: Callable[[str], list[int]], texts: list[bytes], sign: str) -> Tokens:
    names, last = (np.array([f"{i}{end}" for i in range(len(texts))], dtype=object) for end in (",", sign))
    return Tokens(encode, texts, np.array([len(t) for t in texts]), names, last)


@functools.lru_cache(maxsize=2)
def byte_level(tokenizer: str) -> Tokens:
    """Tokens of a byte-level file.  Strings of special tokens are plain text."""
    # Bytes that print stand for themselves in the file, all others for the characters from 256 on.
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    rules = json.loads(tokenizer)
    special = {t["content"] for t in rules["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in rules["model"]["vocab"].items() if piece not in special}
    texts = [b""] * (max(ranks.values()) + 1)
    for text, i in ranks.items():
        texts[i] = text
    merges = tiktoken.Encoding("a", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    return _tokens(merges.encode_ordinary, texts, "|")


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> Tokens:
    """Tokens of a sentencepiece model, which adds the first space of a text itself."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("a piece goes on after a word's end, so texts can't be cut between words")
    texts = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return _tokens(lambda text: library.encode(text[1:], num_threads=1), texts, ";")


def stretches(text: str) -> Iterator[str]:
    """A space and ``text``, cut before spaces that follow a visible character into parts of little more than ``STRETCH`` characters.

    No token of either tokenizer reaches over such a place.
    """
    text, at = f" {text}", 0
    while at < len(text):
        space = WORD_END.search(text, at + STRETCH)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


def written(a: Tokens, b: Tokens, a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """Group by group, A's tokens, the last with a bar, then B's, the last with a semicolon."""
    a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    # A token's place counts the tokens of the other tokenizer that are written before it.
    a_place = np.arange(len(a_ids)) + np.repeat(b_last - b_sizes + 1, a_sizes)
    b_place = np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)
    out = np.empty(len(a_ids) + len(b_ids), dtype=object)
    out[a_place], out[b_place] = a.names[a_ids], b.names[b_ids]
    out[a_place[a_last]], out[b_place[b_last]] = a.last[a_ids[a_last]], b.last[b_ids[b_last]]
    return "".join(out.tolist())


def align_text(text: str | None, a: Tokens, b: Tokens, links: str = "ends") -> tuple[int, int, int, str, np.ndarray]:
    """Tokens of A, tokens of B, groups, the groups as text, and links; nothing where the tokens don't hold the text's exact bytes."""
    parts = []
    for stretch in stretches(text) if text else ():
        exact, a_list, b_list = stretch.encode(), a.encode(stretch), b.encode(stretch)
        if not b"".join([a.texts[i] for i in a_list]) == exact == b"".join([b.texts[i] for i in b_list]):
            parts = []
            break
        a_ids, b_ids = np.array(a_list), np.array(b_list)
        a_sizes, b_sizes, i, j = aligned(a.lengths[a_ids], b.lengths[b_ids], links)
        parts.append((len(a_ids), len(b_ids), len(a_sizes), written(a, b, a_ids, b_ids, a_sizes, b_sizes), a_ids[i] << 32 | b_ids[j]))
    if not parts:
        return 0, 0, 0, "", np.zeros(0, dtype=np.int64)
    n_a, n_b, n_groups, shown, pairs = zip(*parts)
    return sum(n_a), sum(n_b), sum(n_groups), "".join(shown)[:-1], np.concatenate(pairs)


def align(docs: DataFrame, tokenizer: str, model: bytes, links: str = "ends") -> DataFrame:
    """Tokens of every text under both tokenizers, in groups, with links between them.

    Returns doc_id, n_a, n_b and n_groups; groups, as text: ids of A with commas, a bar, ids of B with commas, and a semicolon between
    groups; and links, each as A's id times 2^32 plus B's id (see ``aligned`` for the kinds of ``links``).  Texts that are null or empty or whose
    bytes a tokenizer doesn't keep have no tokens.  Every row stays, also one with a null or repeated doc_id.
    """
    if links not in LINKS:
        raise ValueError(f"links must be one of {LINKS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(tokenizer), pieces(model)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            doc_id, n_a, n_b, groups, shown, pairs = zip(*rows)
            ends = pa.array(np.cumsum([0, *map(len, pairs)], dtype=np.int32))
            return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(shown),
                                               pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs)))],
                                              ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

        rows, size = [], 0
        for given in batches:
            for i, text in zip(given.column(0), given.column(1)):
                rows.append((i.as_py(), *align_text(text.as_py(), a, b, links)))
                size += len(rows[-1][4])
                if size > 8 * STRETCH:
                    yield batch(rows)
                    rows, size = [], 0
        if rows:
            yield batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def pair_counts(links: DataFrame) -> DataFrame:
    """link and count: how often tokens with these two ids are linked in the whole corpus."""
    return links.select(F.explode("links").alias("link")).groupBy("link").count()


def with_counts(links: DataFrame) -> DataFrame:
    """``links`` with n_best and count_sum in place of links.

    A link's count is that of its two ids in the whole corpus; n_best counts the links whose count is the highest that its B id has.
    Of two tokens that end together, one is the end of the other.  So there are no more pairs than
    both vocabularies have ends of tokens (some hundred thousand), whatever the corpus, and their counts can go to every task.
    """
    counts = pair_counts(links).orderBy("link").toArrow()
    keys, count = counts["link"].to_numpy(), counts["count"].to_numpy()
    best = np.zeros(int((keys & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(best, keys & 0xFFFFFFFF, count)

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def sums(links: pa.Array) -> pa.Array:
        out = np.zeros((2, len(links)), dtype=np.int64)
        for row, pairs in enumerate(links):
            link = pairs.values.to_numpy()
            own = count[np.searchsorted(keys, link)] if len(link) else link
            out[:, row] = np.sum(own == best[link & 0xFFFFFFFF]), np.sum(own)
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["n_best", "count_sum"])

    return links.withColumn("_sums", sums("links")).select(*[c for c in links.columns if c != "links"], "_sums.n_best", "_sums.count_sum")


def document_alignment(spark: SparkSession, folder: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Alignment figures of every document; tokens that end together are linked.

    ``tokenizer`` and ``model`` are files; by default byte_bpe_50k.json and piece_bpe_32k.model in the folder that the variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        a = file.read()
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        b = file.read()
    path = scratch_path(spark, "token-links")
    links = align(read_table(spark, folder, "documents"), a, b)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (links.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest.alias("groups_sha256"), "links")
     .write.option("compression", "zstd").parquet(path))
    return with_counts(spark.read.parquet(path)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
