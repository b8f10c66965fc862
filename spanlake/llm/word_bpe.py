"""Encode and decode texts by byte-pair merges, with a segment tree over the ranks of adjacent pairs.

The tree of a word has one leaf per pair of neighbouring symbols, which holds the pair's merge rank and place.  The least
value moves up, so the root names the leftmost pair of lowest rank.  A merge changes three leaves and
what lies above them; merging ends when the root holds no rank.  The trees of many short words are the rows of
one array and change together; a long word has its own.

A tokenizer is given as the text of its ``tokenizers`` JSON file.  That library applies the file's own normalizer and splits
words, where exact Unicode rules matter.  It must be one that drops white space, so a text is encoded
word by word, and a distinct word only once as long as the task remembers it.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from spanlake.sources.tables import read_table

SLAB = 1 << 20           # bytes of text whose words are looked at together
REMEMBERED = 350_000     # distinct words that a task remembers before it starts anew
SIDE_BY_SIDE = 64        # words of up to so many symbols are merged many at a time
_NONE = 1 << 62
_SPACE = re.compile(rb"\s")
# Words of Latin letters and plain signs, "<" aside: no rule of Unicode joins or divides their characters.
_LATIN = re.compile(r"[!-;=-~\u00a1-\u00ac\u00ae-\u024f]+").fullmatch


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """``symbols`` after all merges; ``merges`` gives the rank and the new symbol of a pair."""
    count = len(symbols)
    if count < 2:
        return symbols
    size = 1 << (count - 1).bit_length()
    symbols, after, before = list(symbols), list(range(1, count + 1)), list(range(-1, count - 1))
    get = merges.get
    tree = [_NONE] * (2 * size)
    for i in range(count - 1):
        found = get((symbols[i], symbols[i + 1]))
        if found:
            tree[size + i] = found[0] * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(at: int) -> None:
        """Set the leaf of the pair that begins at ``at`` and the nodes above it."""
        right = after[at]
        found = get((symbols[at], symbols[right])) if right < count else None
        node, value = size + at, found[0] * size + at if found else _NONE
        while node and tree[node] != value:
            tree[node] = value
            other = tree[node ^ 1] if node > 1 else value
            value = other if other < value else value
            node >>= 1

    while tree[1] != _NONE:
        at = tree[1] % size
        gone = after[at]
        symbols[at] = get((symbols[at], symbols[gone]))[1]
        after[at] = after[gone]
        after[gone] = count
        update(gone)
        update(at)
        if after[at] < count:
            before[after[at]] = at
        if before[at] >= 0:
            update(before[at])
    out, at = [], 0
    while at < count:
        out.append(symbols[at])
        at = after[at]
    return out


class Merges:
    """Merge ranks: by pair for one word at a time, and as arrays for many."""

    def __init__(self, pairs: list[tuple[int, int]], results: list[int], symbols: int):
        self.by_pair = {pair: (rank, new) for rank, (pair, new) in enumerate(zip(pairs, results))}
        self.results, self.symbols = np.array(results, dtype=np.int64), symbols
        keys = np.array([a * symbols + b for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], _NONE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs can merge, and the ranks of those; symbols below 0 never do."""
        key = np.where((left < 0) | (right < 0), -1, left * self.symbols + right)
        place = np.searchsorted(self.keys, key)
        found = self.keys[place] == key
        return found, self.order[place[found]]


def merged_side_by_side(words: np.ndarray, merges: Merges) -> np.ndarray:
    """Each row of ``words`` (symbols, then -1) after all merges, with -1 where a symbol is gone: one tree per row."""
    count, size = words.shape
    symbols = np.concatenate([words, np.full((count, 1), -1)], axis=1)
    after, before = np.tile(np.arange(1, size + 2), (count, 1)), np.tile(np.arange(-1, size), (count, 1))
    tree = np.full((count, 2 * size), _NONE)

    def set_leaves(rows: np.ndarray, at: np.ndarray) -> None:
        found, ranks = merges.ranks(symbols[rows, at], symbols[rows, after[rows, at]])
        tree[rows, size + at] = _NONE
        tree[rows[found], size + at[found]] = ranks * size + at[found]

    def climb(rows: np.ndarray, node: np.ndarray) -> None:
        for _ in range(size.bit_length() - 1):
            above = node >> 1
            tree[rows, above] = np.minimum(tree[rows, node], tree[rows, node ^ 1])
            node = above

    found, ranks = merges.ranks(symbols[:, :-1], symbols[:, 1:])
    tree[:, size:][found] = ranks * size + np.nonzero(found)[1]
    for node in range(size - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    rows = np.arange(count)
    while len(rows := rows[tree[rows, 1] != _NONE]):
        rank, at = np.divmod(tree[rows, 1], size)
        gone = after[rows, at]
        following = after[rows, gone]
        symbols[rows, at], symbols[rows, gone] = merges.results[rank], -1
        after[rows, at], before[rows, following] = following, at
        first = before[rows, at]
        inner = first >= 0
        tree[rows, size + gone] = _NONE
        changed, pairs = np.concatenate([rows, rows[inner]]), np.concatenate([at, first[inner]])
        set_leaves(changed, pairs)
        climb(np.concatenate([rows, changed]), size + np.concatenate([gone, pairs]))
    return symbols[:, :size]


def _packed(ids: np.ndarray | list[int]) -> bytes:
    return np.asarray(ids, dtype=np.int32).tobytes()


def _plain_pattern(rules: dict) -> regex.Pattern | None:
    """The file's pattern of words or a line end, if lower case and this pattern are all that its rules do to Latin words, and no special token is one.

    Such words then need no detour through the library, which gives the same.
    """
    normal = (rules["normalizer"] or {}).get("normalizers", [])
    split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    if ([n["type"] for n in normal] == ["NFC", "Replace", "Lowercase"] and normal[1]["pattern"] == {"Regex": r"\s+"}
            and [p["type"] for p in split] == ["Split", "ByteLevel"] and "Regex" in split[0]["pattern"] and split[0]["invert"]
            and all("<" in t["content"] for t in rules["added_tokens"]) and split[0]["behavior"] == "Removed" and not split[1]["use_regex"] and not split[1]["add_prefix_space"]):
        return regex.compile(rf"\n|{split[0]['pattern']['Regex']}")
    return None


class WordEncoder:
    """Ids of words; special tokens are found inside words, as they stand in the text."""

    def __init__(self, tokenizer: str):
        rules = json.loads(tokenizer)
        model, added = rules["model"], rules["added_tokens"]
        self.library = Tokenizer.from_str(tokenizer)
        names = {i: piece for piece, i in self.library.get_vocab(with_added_tokens=True).items() if piece}
        self.known_ids, self.pieces_by_id = pa.array(names.keys(), pa.int32()), pa.array(names.values(), pa.large_string())
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.merges = Merges([(self.vocabulary[a], self.vocabulary[b]) for a, b in pairs],
                             [self.vocabulary[a + b] for a, b in pairs], max(self.vocabulary.values()) + 1)
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.plain = _plain_pattern(rules)
        # Bytes that print stand for themselves in the file, all others for the characters from 256 on.
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in prints)}
        self.byte_of = {ord(sign): b for b, sign in signs.items()}
        self.inner = np.array([self.vocabulary[signs[b]] for b in range(256)])
        self.last = np.array([self.vocabulary[signs[b] + self.end] for b in range(256)])
        # Ids of words and of their pieces, as the bytes of 32-bit numbers.
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}

    def _learn_pieces(self, pieces: set[bytes]) -> None:
        sizes = defaultdict(list)
        for piece in pieces:
            sizes[(len(piece) - 1).bit_length()].append(piece)
        for power, group in sizes.items():
            lengths = np.array([len(p) for p in group])
            ends = np.cumsum(lengths)
            data = np.frombuffer(b"".join(group), dtype=np.uint8)
            symbols = self.inner[data]
            symbols[ends - 1] = self.last[data[ends - 1]]
            if 1 << power > SIDE_BY_SIDE:
                found = [merged(symbols[e - n:e].tolist(), self.merges.by_pair) for e, n in zip(ends.tolist(), lengths.tolist())]
                self.pieces.update(zip(group, map(_packed, found)))
                continue
            table = np.full((len(group), 1 << power), -1)
            table[np.repeat(np.arange(len(group)), lengths), np.arange(len(data)) - np.repeat(ends - lengths, lengths)] = symbols
            if power:
                table = merged_side_by_side(table, self.merges)
            ids, at = _packed(table[table >= 0]), 0
            for piece, end in zip(group, (4 * np.cumsum((table >= 0).sum(axis=1))).tolist()):
                self.pieces[piece] = ids[at:end]
                at = end

    def _parts(self, text: str) -> list:
        """Ids of special tokens and the pieces between them, in order, by the library's own rules."""
        out = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                out += [piece.translate(self.byte_of).encode("latin-1") for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def learn(self, words: set[bytes]) -> None:
        """Work out the ids of all new ``words``, without white space of plain ASCII in them."""
        new = [word for word in words if word not in self.words]
        texts = b"\n".join(new).decode().split("\n")
        latin = [bool(self.plain and _LATIN(text)) for text in texts]
        # Latin words are divided all at once; line ends stay between them.
        pieces = self.plain.findall("\n".join(compress(texts, latin)).lower()) if self.plain else []
        others = {word: self._parts(text) for word, text, plain in zip(new, texts, latin) if not plain}
        unknown = {piece.encode() for piece in set(pieces)} | {p for parts in others.values() for p in parts if isinstance(p, bytes)}
        self._learn_pieces(unknown - self.pieces.keys() - {b"\n"})

        found: list[bytes] = []
        plain_words = compress(new, latin)
        for piece in pieces:
            if piece == "\n":
                self.words[next(plain_words)] = b"".join(found)
                found = []
            else:
                found.append(self.pieces[piece.encode()])
        for word in plain_words:
            self.words[word] = b"".join(found)
        for word, parts in others.items():
            self.words[word] = b"".join([self.pieces[p] if isinstance(p, bytes) else _packed([p]) for p in parts])

    def encode(self, texts: Iterable[bytes | None]) -> list[np.ndarray]:
        """Ids of each text.  Long texts are taken in stretches, short ones together."""
        out, waiting, size = [], [], 0

        def finish() -> None:
            if len(self.words) > REMEMBERED:
                self.words, self.pieces = {}, {}
            self.learn(set(chain.from_iterable(words for _, words in waiting)))
            for number, words in waiting:
                out[number].append(np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32))
            waiting.clear()

        for text in texts:
            out.append([])
            for stretch in stretches(text or b""):
                waiting.append((len(out) - 1, stretch.split()))
                size += len(stretch)
                if size >= SLAB:
                    finish()
                    size = 0
        finish()
        return [np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32) for ids in out]


def stretches(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space into parts of little more than ``SLAB`` bytes."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + SLAB)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def ids_of(texts: pa.Array, encoder: WordEncoder) -> pa.Array:
    """A list of ids for each text; empty for null and empty texts."""
    found = encoder.encode(t.as_py() for t in texts.cast(pa.large_binary()))
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *found])))


def texts_of(ids: pa.Array, encoder: WordEncoder) -> pa.Array:
    """The text of each list of ids; null for null."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    pieces = encoder.pieces_by_id.take(pc.index_in(ids.flatten(), encoder.known_ids))
    kept = np.concatenate([[0], np.cumsum(pieces.is_valid().to_numpy(zero_copy_only=False))])
    ends = kept[np.concatenate([[0], np.cumsum(lengths)])]
    lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pieces.drop_null())
    decoder = encoder.library.decoder
    joined = pa.array([decoder.decode(row) for row in lists.to_pylist()], pa.string()) if decoder else pc.binary_join(lists, pa.scalar(" ", pa.large_string()))
    return pc.if_else(ids.is_valid(), joined.cast(pa.string()), None)


def encoded(text: Column, tokenizer: str) -> Column:
    """Ids of a text column as array<int>; an empty array for null and empty texts.

    ``tokenizer`` is the content of a JSON file, which goes to every task.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return ids_of(texts, word_encoder(tokenizer))

    return ids(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of an array of ids, special tokens included; null for null.  Ids that the tokenizer lacks are left out."""

    @F.arrow_udf(StringType())
    def text(arrays: pa.Array) -> pa.Array:
        return texts_of(arrays, word_encoder(tokenizer))

    return text(ids)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (array<int>) and decoded (text read back from the ids) for every row of ``docs``.

    Null, empty and blank texts have no ids and decode to an empty text.  Repeated rows and null doc_ids stay.
    """

    # One function for both columns: Spark would encode each text again for a second function that takes the ids.
    @F.arrow_udf("ids array<int>, decoded string")
    def both_ways(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer)
        ids = ids_of(texts, encoder)
        return pa.StructArray.from_arrays([ids, texts_of(ids, encoder)], ["ids", "decoded"])

    return docs.select("doc_id", both_ways("text").alias("both")).select("doc_id", "both.ids", "both.decoded")


def document_encodings(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    ``tokenizer`` is a JSON file; by default word_bpe_49k.json in the folder that the variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rows = encode_texts(read_table(spark, folder, "documents"), file.read())
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
