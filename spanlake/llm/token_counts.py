"""Count the tokens of texts under a unigram vocabulary, by dynamic programming over a trie of pre-tokens.

A text, with one space put before it as sentencepiece does, is cut into pre-tokens that cover all its bytes: before each run of
spaces, and wherever no vocabulary piece holds the two bytes side by side (so at line breaks and tabs, as a rule).  The distinct
pre-tokens of a batch form a trie, and the best score of each node, the beginning of a pre-token, is computed once for all pre-tokens
that begin so.  A node's best split ends in some vocabulary piece, which leads back to an ancestor; the
number of tokens is stored at each node, and pre-tokens read it where they end.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spanlake.llm.words import CHUNK, joined, per_text, span_hashes
from spanlake.sources.tables import read_table

SPACE = "▁"
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model with a log-probability each.

    A model without probabilities holds ranks instead; a piece of rank r then has a probability in proportion to 1 / (r + 10).
    Single bytes that no piece covers cost as much as the rarest piece and more.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranks = np.arange(len(ids)) + 10.0
    scores = -np.log(ranks) - np.log(np.sum(1 / ranks))
    return {model.id_to_piece(i).replace(SPACE, " ").encode(): float(s) for i, s in zip(ids, scores)}


class Vocabulary:
    """Pieces by length, each length with its hashes in order; single bytes always have a score.

    ``together`` tells for each two bytes whether a piece holds them side by side.
    """

    def __init__(self, pieces: dict[bytes, float]):
        lowest = min(pieces.values(), default=0.0)
        self.byte = np.full(256, lowest - 10.0)
        self.together = np.zeros((256, 256), dtype=bool)
        by_length: dict[int, list] = {}
        for piece, score in pieces.items():
            if len(piece) == 1:
                self.byte[piece[0]] = score
            elif piece:
                self.together[list(piece[:-1]), list(piece[1:])] = True
                value = 0
                for b in piece:
                    value = (value * int(_PRIME) + b + 1) % (1 << 64)
                by_length.setdefault(len(piece), []).append((value, score))
        self.lengths = {}
        for n, pairs in sorted(by_length.items()):
            pairs.sort()
            self.lengths[n] = (np.array([p[0] for p in pairs], dtype=np.uint64), np.array([p[1] for p in pairs]))
        self.power = np.array([pow(int(_PRIME), n, 1 << 64) for n in range(max(self.lengths, default=1) + 1)], dtype=np.uint64)


def best_counts(data: np.ndarray, first: np.ndarray, last: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Tokens in the best split of each pre-token ``data[first:last]``; of equally good splits, one with a shorter last piece.

    Level d of the trie holds the distinct beginnings of d bytes.  ``node`` is the node of each pre-token at the current level.
    """
    count = len(first)
    length = last - first
    longest = max(words.lengths, default=1)
    result = np.zeros(count, dtype=np.int64)
    alive = np.arange(count)
    node = np.zeros(count, dtype=np.int64)
    levels = [(np.zeros(1), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.int64))]
    depth = 0
    while len(alive):
        byte = data[first[alive] + depth]
        _, at, node_now = np.unique(node[alive] * 256 + byte, return_index=True, return_inverse=True)
        parent, byte = node[alive][at], byte[at].astype(np.int64)
        depth += 1
        above = levels[-1]
        value = above[2][parent] * _PRIME + (byte + 1).astype(np.uint64)
        score, tokens = above[0][parent] + words.byte[byte], above[1][parent] + 1
        ancestor = parent
        for back in range(2, min(depth, longest) + 1):
            ancestor = levels[-back + 1][3][ancestor]
            if back in words.lengths:
                hashes, scores = words.lengths[back]
                begin = levels[-back]
                piece = value - begin[2][ancestor] * words.power[back]
                found = np.minimum(np.searchsorted(hashes, piece), len(hashes) - 1)
                better = (hashes[found] == piece) & (begin[0][ancestor] + scores[found] > score + 1e-12)
                score = np.where(better, begin[0][ancestor] + scores[found], score)
                tokens = np.where(better, begin[1][ancestor] + 1, tokens)
        levels = [*levels[-longest:], (score, tokens, value, parent)]
        node[alive] = node_now
        done = length[alive] == depth
        result[alive[done]] = tokens[node_now[done]]
        alive = alive[~done]
    return result


def pre_tokens(data: np.ndarray, starts: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Where each pre-token of ``data`` begins; texts begin at ``starts``."""
    begins = np.zeros(len(data), dtype=bool)
    for at in range(1, len(data), CHUNK):
        before, byte = data[at - 1:at - 1 + CHUNK], data[at:at + CHUNK]
        before = before[:len(byte)]
        begins[at:at + CHUNK] = (byte == 32) & (before != 32) | ~words.together[before, byte]
    begins[starts] = True
    return np.flatnonzero(begins)


def text_counts(texts: pa.Array, words: Vocabulary) -> np.ndarray:
    """Tokens of each text, white space included; 0 for null and empty texts."""
    data, starts = joined(texts)
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    # One byte later, the line feed after each text has room for the space before the next.
    spaced = np.concatenate([np.frombuffer(b" ", dtype=np.uint8), data[:-1]])
    spaced[starts[:-1]] = 32
    first = pre_tokens(spaced, starts[:-1], words)
    last = np.append(first[1:], len(spaced))
    _, at, which = np.unique(span_hashes(spaced, first, last, fold=False), return_index=True, return_inverse=True)
    total = np.concatenate([[0], np.cumsum(best_counts(spaced, first[at], last[at], words)[which])])
    place = per_text(first, starts)
    return np.where(np.diff(starts) > 1, total[place[1:]] - total[place[:-1]], 0)


def count_tokens(docs: DataFrame, vocabulary: dict[bytes, float]) -> DataFrame:
    """doc_id and n_tokens for every row of ``docs``; the vocabulary goes to every task."""
    words = Vocabulary(vocabulary)

    @F.arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(text_counts(texts, words))

    return docs.select("doc_id", tokens("text").alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a sentencepiece model (a file; by default one in the folder TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary(path))
