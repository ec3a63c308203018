"""Ranked lexical search of a whole corpus for a set of query texts, with a trie of documents.

Only terms that some query holds matter, so each document is kept as a short vector of these terms and their
frequencies, the commonest term first. A task puts the vectors of a bounded block of documents into a trie, in which
documents that open with the same terms share a path. Every node knows the highest frequency of each term and
the smallest length measure below it, hence the highest score that any of its documents can reach. Each query goes
through the trie depth first, best branch first, and leaves out the branches that cannot enter its ranking.
"""

from __future__ import annotations

import heapq
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.session import stage_table

LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same as bytes: ASCII other than letters and digits separates terms, A-Z are lower-cased.
FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
QUERY_TERMS = 1 << 14  # terms of the queries that are searched for together
TRIE_DOCS, TRIE_POSTINGS, LEAF_DOCS = 8192, 1 << 21, 64


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct terms of each query id."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.array_distinct(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0)))
    return queries.select(F.col(id_col).alias("item_id"), F.explode(terms).alias("term")).distinct()


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the numbers and frequencies of those in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().translate(FOLDED).split()
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class DocumentTrie:
    """A block of documents, given as term vectors in order of term, with score bounds for every branch.

    ``ends`` are the ends of each document's stretch of ``terms`` and ``counts``; ``lengths`` are the length measures.
    """

    def __init__(self, ids: list, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        starts = np.concatenate([[0], ends[:-1]])
        data = terms.astype(">u4").tobytes()
        keys = [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        sizes = (ends - starts)[order]
        self.ids, self.lengths = [ids[i] for i in order.tolist()], lengths[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.terms, self.counts = terms[at], counts[at]
        self.rows = np.repeat(np.arange(len(order)), sizes)
        self.ranges: list[tuple[int, int]] = [(0, len(order))]
        self.children: list[range] = []
        for node in self._unsplit():
            groups = self._branches(*node)
            self.children.append(range(len(self.ranges), len(self.ranges) + len(groups)))
            self.ranges.extend(groups)
        self._set_bounds(n_terms)

    def _unsplit(self) -> Iterator[tuple[int, int]]:
        while len(self.children) < len(self.ranges):
            yield self.ranges[len(self.children)]

    def _vector(self, row: int) -> np.ndarray:
        return self.terms[self.starts[row]:self.starts[row + 1]]

    def _branches(self, low: int, high: int) -> list[tuple[int, int]]:
        """Cut a run of documents where the term after their common path changes; small neighbours stay together."""
        if high - low <= LEAF_DOCS:
            return []
        first, last = self._vector(low), self._vector(high - 1)
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[:shared] != last[:shared])
        depth = int(differ[0]) if len(differ) else shared
        if depth == len(last):
            return []  # all have the same terms
        places = self.starts[low:high] + depth
        after = np.where(places < self.starts[low + 1:high + 1], self.terms[np.minimum(places, len(self.terms) - 1)], -1)
        cuts = [low, *(np.flatnonzero(np.diff(after)) + low + 1).tolist(), high]
        groups = [(cuts[0], cuts[1])]
        for a, b in zip(cuts[1:], cuts[2:]):
            if b - groups[-1][0] <= LEAF_DOCS:
                groups[-1] = (groups[-1][0], b)
            else:
                groups.append((a, b))
        return groups

    def _set_bounds(self, n_terms: int) -> None:
        self.highest = np.zeros((len(self.ranges), n_terms), np.int64 if self.counts.max(initial=0) >= 1 << 31 else np.int32)
        self.shortest = np.array([self.lengths[a:b].min() for a, b in self.ranges])
        leaf = np.zeros(len(self.ids), int)
        for node, (a, b) in enumerate(self.ranges):
            if not self.children[node]:
                leaf[a:b] = node
        np.maximum.at(self.highest, (leaf[self.rows], self.terms), self.counts)
        for node in reversed(range(len(self.ranges))):  # children come after their parent
            if self.children[node]:
                below = self.children[node]
                self.highest[node] = self.highest[below.start:below.stop].max(axis=0)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], keep: int) -> list[tuple]:
        """Merge the block's documents into ``best``, a sorted list of at most ``keep`` (-score, id is null, id)."""
        place = np.full(self.highest.shape[1], -1)
        place[terms] = np.arange(len(terms))
        waiting = [(math.inf, 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound <= 0 or (len(best) == keep and bound < -best[-1][0]):
                continue
            below = self.children[node]
            if below:
                bounds = (weights * term_scores(self.highest[below.start:below.stop, terms].astype(np.int64),
                                                self.shortest[below.start:below.stop, None])).sum(axis=1)
                waiting.extend(sorted(zip(bounds.tolist(), below)))
                continue
            low, high = self.ranges[node]
            held = slice(self.starts[low], self.starts[high])
            at = place[self.terms[held]]
            hits = np.flatnonzero(at >= 0)
            rows = self.rows[held][hits]
            scores = np.zeros(high - low, np.int64)
            np.add.at(scores, rows - low, weights[at[hits]] * term_scores(self.counts[held][hits].astype(np.int64), self.lengths[rows]))
            least = -best[-1][0] if len(best) == keep else 1
            found = [(-int(scores[i]), self.ids[low + i] is None, self.ids[low + i] or 0) for i in np.flatnonzero(scores >= max(least, 1)).tolist()]
            if found:
                best = heapq.nsmallest(keep, best + found)
        return best


def term_scores(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How much a term of this frequency adds per unit of its weight; rises with the frequency, falls with the length."""
    return (1_000_000_000 * counts) // (1000 * counts + 20 * lengths)


def _search_block(docs: DataFrame, queries: list[tuple[object, list[str]]], keep: int) -> DataFrame:
    """The ``keep`` best documents of every task for each of ``queries``."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    vectors = stage_table(_term_vectors(docs, {t.encode(): i for t, i in vocabulary.items()}), "terms")
    n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    by_frequency = np.array(sorted(range(len(vocabulary)), key=lambda i: (-holding.get(i, 0), i)), int)
    rank = np.empty(len(vocabulary), int)
    rank[by_frequency] = np.arange(len(vocabulary))
    wanted = [(item, np.array([vocabulary[t] for t in terms])) for item, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        for block in _blocks(batches):
            sizes, terms = block.column("n").to_numpy(), rank[block.column("terms").combine_chunks().flatten().to_numpy()]
            counts = block.column("counts").combine_chunks().flatten().to_numpy()
            ends = np.cumsum(block.column("terms").combine_chunks().value_lengths().to_numpy())
            order = np.argsort(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) * len(rank) + terms)
            trie = DocumentTrie(block.column("doc_id").to_pylist(), 50 + (50 * sizes * n_docs) // n_words, ends, terms[order], counts[order], len(rank))
            best = [trie.search(rank[terms], weight[terms], found, keep) for (_, terms), found in zip(wanted, best)]
        rows = [(item, None if unknown else doc_id, -score) for (item, _), found in zip(wanted, best) for score, unknown, doc_id in found]
        yield pa.RecordBatch.from_pylist([dict(zip(RANKED.names, r)) for r in rows], RANKED)

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


RANKED = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined into blocks of bounded size; a single longer document is a block of its own."""
    held, postings = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            size = len(part.column("terms").flatten())
            if held and (postings + size > TRIE_POSTINGS or sum(p.num_rows for p in held) + part.num_rows > TRIE_DOCS):
                yield pa.Table.from_batches(held)
                held, postings = [], 0
            held.append(part)
            postings += size
    if held:
        yield pa.Table.from_batches(held)


def ranked_documents(docs: DataFrame, queries: DataFrame, keep: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``keep`` documents of ``docs`` that match each query best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of letters and digits, with A-Z lower-cased. A term counts more the fewer documents hold it, and more often in
    shorter documents. Only scores above 0 are ranked; equal scores go by ascending ``doc_id``, null last.

    Null and empty texts hold no term and are never found. Rows that repeat a document are ranked each for itself. Texts that share a
    query id are one query. Further columns are ignored. Without queries or documents the result is empty.
    Queries are searched for in blocks of about ``QUERY_TERMS`` terms, each in a pass over all documents.
    """
    terms = stage_table(_query_terms(queries, query_id_col, query_text_col), "queries")
    blocks = max(1, math.ceil(terms.count() / QUERY_TERMS))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(F.collect_list("term").alias("terms"))
        asked = [(r.item_id, sorted(r.terms)) for r in part.collect()]
        if asked:
            found = found.union(_search_block(docs, asked, keep))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``documents`` that match each text of ``benchmark`` best."""
    docs, items = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
