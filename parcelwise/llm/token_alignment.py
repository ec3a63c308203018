"""Alignment of the tokens that two tokenizers give the same text.

Both tokenizers cut the same bytes. Where a token of each ends at one place, the text can be cut for both. These places are
found by dividing: look for a shared end near the middle of a stretch by bisecting the ends of either side in turn,
cut there, and go on with both halves. A stretch without a shared end inside is a group of tokens that belong together.
All stretches of a block of texts are divided at the same time.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.llm.blocks import text_blocks
from parcelwise.llm.vocabularies import byte_encoding, vocabulary_file
from parcelwise.session import stage_table

PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20
CACHED_CHARS = 1 << 22
PAIRS_AT_ONCE = 1 << 20  # counted token pairs that are sent to all tasks together
#: No token of either tokenizer goes on from a character that is not white space to a space. So texts can be cut at these spaces.
WORD_STARTS = re.compile(r"(?<=\S) ")
OTHER_SPACES = re.compile(r"\s ")


@dataclass
class Aligned:
    """Tokens of a block of texts by both tokenizers (``a`` and ``b``).

    ``ends_a`` and ``ends_b`` open with 0 and go on with the byte at which each token ends, counted over the whole block.
    ``cuts_a`` and ``cuts_b`` are the places in them of every shared end, ``texts`` those of the ends of texts among the cuts.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    texts: np.ndarray


class TwoTokenizers:
    """A byte-level BPE vocabulary (``a``) and a piece model with byte fallback (``b``), over the same bytes.

    Texts are encoded word by word, which gives the same tokens as whole texts, and common words are remembered.
    """

    def __init__(self, vocabulary: str, pieces: str):
        self.encoding = byte_encoding(vocabulary)
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * self.encoding.n_vocab
        for token in self.encoding.token_byte_values():
            self.bytes_a[self.encoding.encode_single_token(token)] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.model.vocab_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.space = self.model.piece_to_id("▁")
        self._forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        """Encode words, each behind the space that it was cut at."""
        for word, b in zip(words, self.model.encode(words, num_threads=1)):
            b = b or [self.space]
            if b"".join([self.bytes_b[i] for i in b]) != b" " + word.encode():
                self.changed.add(word)  # the byte-level vocabulary changes nothing
            self.known_a[word], self.known_b[word] = array("i", self.encoding.encode_ordinary(" " + word)).tobytes(), array("i", b).tobytes()
            self.held += len(word)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text behind one space; none for empty texts and those whose bytes a tokenizer changes."""
        if self.held > CACHED_CHARS:
            self._forget()
        found = []
        for text in texts:
            words = [] if not text else WORD_STARTS.split(text) if OTHER_SPACES.search(" " + text) else text.split(" ")
            new = set(words).difference(self.known_a)
            if new:
                self._learn(list(new))
            if self.changed and not self.changed.isdisjoint(words):
                words = []
            found.append(tuple(np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for known in (self.known_a, self.known_b)))
        return found

    def align(self, texts: list[str | None]) -> Aligned:
        encoded = self.encode(texts)
        a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
        ends_a, ends_b = (np.concatenate([[0], np.cumsum(sizes[ids])]) for sizes, ids in ((self.sizes_a, a), (self.sizes_b, b)))
        text_a, text_b = (np.cumsum([len(e[side]) for e in encoded]) for side in (0, 1))
        cuts_a, cuts_b = shared_ends(ends_a, ends_b, text_a, text_b)
        return Aligned(a, b, ends_a, ends_b, cuts_a, cuts_b, np.searchsorted(cuts_a, text_a, "right"))


def _next_shared(a: np.ndarray, b: np.ndarray, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the first value from ``a[i]`` on that both hold; their last values are equal."""
    i, j, left = i.copy(), np.empty_like(i), np.arange(len(i))
    while len(left):
        j[left] = np.searchsorted(b, a[i[left]])
        left = left[b[j[left]] != a[i[left]]]
        i[left] = np.searchsorted(a, b[j[left]])
    return i, j


def shared_ends(a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of all values above 0 that both hold.

    Both rise from 0. ``stops_a`` and ``stops_b`` are places of values known to be shared, up to the last one.
    """
    back_a, back_b = -a[::-1], -b[::-1]
    high_a, high_b = np.unique(stops_a), np.unique(stops_b)
    high_a, high_b = high_a[high_a > 0], high_b[high_b > 0]
    low_a, low_b = np.concatenate([[0], high_a[:-1]]), np.concatenate([[0], high_b[:-1]])
    if not len(high_a):
        return high_a, high_b
    found = [(high_a, high_b)]
    while True:
        divisible = (high_a - low_a > 1) & (high_b - low_b > 1)
        low_a, low_b, high_a, high_b = (x[divisible] for x in (low_a, low_b, high_a, high_b))
        if not len(low_a):
            break
        middle = (low_a + high_a) // 2
        cut_a, cut_b = _next_shared(a, b, middle)
        before = np.flatnonzero(cut_a == high_a)  # no shared end in the second half
        i, j = _next_shared(back_a, back_b, len(a) - middle[before])
        cut_a[before], cut_b[before] = len(a) - 1 - i, len(b) - 1 - j
        inside = cut_a > low_a
        after = inside.copy()
        after[before] = False  # that half is known to be one group
        found.append((cut_a[inside], cut_b[inside]))
        low_a, high_a = np.concatenate([low_a[inside], cut_a[after]]), np.concatenate([cut_a[inside], high_a[after]])
        low_b, high_b = np.concatenate([low_b[inside], cut_b[after]]), np.concatenate([cut_b[inside], high_b[after]])
    return tuple(np.sort(np.concatenate([f[side] for f in found])) for side in (0, 1))


@lru_cache(maxsize=2)
def _tokenizers(vocabulary: str, pieces: str) -> TwoTokenizers:
    return TwoTokenizers(vocabulary, pieces)


def _aligned_blocks(batches: Iterator[pa.RecordBatch], vocabulary: str | None, pieces: str | None) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    both = _tokenizers(vocabulary or vocabulary_file(), pieces or vocabulary_file(PIECES))
    for batch in batches:
        for block in text_blocks(batch, "text", BLOCK_BYTES):
            yield block, both.align(block.column("text").to_pylist())


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def aligned_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The tokens of every text by both tokenizers, in groups that cover the same bytes.

    Columns: ``doc_id``; ``a`` and ``b``, the ids; ``ends_a`` and ``ends_b``, the number of ids up to the end of each group.
    ``vocabulary`` is a byte-level BPE file and ``pieces`` a piece model (by default those in ``TOKENIZER_DIR``). Both
    see the text behind one space, and the names of special tokens inside texts are plain text.

    Null and empty texts have no tokens, nor have texts of which a tokenizer changes a byte. Repeated rows and ids are kept. Texts of any
    length are aligned whole. Further columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _aligned_blocks(batches, vocabulary, pieces):
            groups = np.concatenate([[0], found.texts])
            columns = [block.column("doc_id")]
            for ids, cuts in ((found.a, found.cuts_a), (found.b, found.cuts_b)):
                ends = np.concatenate([[0], cuts])[groups]
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))
                within = cuts - np.repeat(ends[:-1], np.diff(groups))
                columns.append(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(within, pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "ends_a", "b", "ends_b"])

    return _texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, a array<int>, ends_a array<int>, b array<int>, ends_b array<int>")


@lru_cache(maxsize=1)
def _written_ids(n: int) -> list[bytes]:
    """Every id followed by a comma, a bar and a semicolon."""
    return [b"%d%s" % (i, mark) for i in range(n) for mark in (b",", b"|", b";")]


def _group_digests(found: Aligned) -> list[str]:
    """Checksum of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    if not len(found.cuts_a):
        return [""] * len(found.texts)
    sizes_a, sizes_b = np.diff(found.cuts_a, prepend=0), np.diff(found.cuts_b, prepend=0)
    marks = np.empty(len(found.a) + len(found.b), np.int64)
    marks[np.arange(len(found.a)) + np.repeat(found.cuts_b - sizes_b, sizes_a)] = 3 * found.a.astype(np.int64)
    marks[np.arange(len(found.b)) + np.repeat(found.cuts_a, sizes_b)] = 3 * found.b.astype(np.int64)
    marks[found.cuts_a + found.cuts_b - sizes_b - 1] += 1
    marks[found.cuts_a + found.cuts_b - 1] += 2
    table = _written_ids(int(max(found.a.max(), found.b.max())) + 1 + 0xFFFF & ~0xFFFF)
    ends = np.concatenate([[0], (found.cuts_a + found.cuts_b)])[np.concatenate([[0], found.texts])].tolist()
    return [hashlib.sha256(b"".join([table[m] for m in marks[low:high].tolist()])[:-1]).hexdigest() if high > low else ""
            for low, high in zip(ends, ends[1:])]


LINKED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "links array<struct<a: int, b: int, times: int>>")


def _linked_tokens(docs: DataFrame, vocabulary: str | None, pieces: str | None) -> DataFrame:
    """Counts and checksum of every text's alignment, and how often each pair of tokens overlaps in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for block, found in _aligned_blocks(batches, vocabulary, pieces):
            # the ends of both sides cut the text into pieces that lie in one token of each
            ends = np.union1d(found.ends_a[1:], found.ends_b[1:])
            at_a, at_b = np.searchsorted(found.ends_a, ends) - 1, np.searchsorted(found.ends_b, ends) - 1
            cuts = np.concatenate([[0], found.texts])
            token_ends = [np.concatenate([[0], c])[cuts] for c in (found.cuts_a, found.cuts_b)]
            text = np.searchsorted(token_ends[0][1:], at_a, "right")
            width_b = int(found.b.max(initial=0)) + 1
            width = (int(found.a.max(initial=0)) + 1) * width_b
            pairs, times = np.unique(text * width + found.a[at_a].astype(np.int64) * width_b + found.b[at_b], return_counts=True)
            links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (pairs % width // width_b, pairs % width_b, times)], ["a", "b", "times"])
            firsts = np.searchsorted(pairs, np.arange(block.num_rows + 1) * width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(block.num_rows)), block.column("doc_id"), *[pa.array(np.diff(e)) for e in (*token_ends, cuts)],
                 pa.array(np.bincount(text, minlength=block.num_rows)), pa.array(_group_digests(found)),
                 pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), links)], [c.split()[0] for c in LINKED.split(", ")[:8]])
            row += block.num_rows

    return docs.mapInArrow(run, LINKED)


def alignment_support(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """How well the whole corpus supports the alignment of each text.

    Two tokens are linked if they share a byte. A pair of ids counts as often as there are texts that hold it linked. Per row of ``docs``:
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose pair has the highest count among the pairs of its ``a`` id;
    ``count_sum``, the counts of all links together; ``groups_sha256``, a checksum of the groups. Texts without tokens, as in ``aligned_tokens``, have
    zeros and an empty checksum.

    Counts meet the texts in slices of at most about ``PAIRS_AT_ONCE`` pairs, each small enough to be sent to every task.
    """
    texts = stage_table(_linked_tokens(_texts(docs, id_col, text_col), vocabulary, pieces), "links")
    links = texts.select(F.explode("links").alias("link"))
    counts = links.groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    highest = F.max("count").over(Window.partitionBy("a"))
    counts = stage_table(counts.select("a", "b", "count", (F.col("count") == highest).alias("best")), "pairs")
    slices = max(1, math.ceil(counts.count() / PAIRS_AT_ONCE))
    results = [c.split()[0] for c in LINKED.split(", ")[:7]]
    linked = texts.select(*results, F.explode_outer("links").alias("link")).select(*results, "link.*")
    supported = reduce(DataFrame.unionByName, [
        linked.join(F.broadcast(counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(slices)) == k)), ["a", "b"], "left") for k in range(slices)])
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).alias
    return (supported.groupBy(*results).agg(total(F.when(F.col("best"), F.col("times").cast("long")))("n_best"), total(F.col("times") * F.col("count"))("count_sum"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of both tokenizers on every row of ``documents``, with its support in the whole table."""
    return alignment_support(spark.read.parquet(os.path.join(folder, "documents.parquet")))
