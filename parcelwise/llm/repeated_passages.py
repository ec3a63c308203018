"""Removal of long passages that already occur earlier in the corpus.

Every string of ``width`` bytes that starts a second time is a repeat, and all bytes that
repeats cover are removed. The search runs in three steps:

1. Each ``width``-byte window chooses an anchor inside it by content (the smallest hash of its
   short substrings), so equal windows choose equal anchors. Neighbouring windows with
   one anchor form a run. Runs that are equal as a whole are settled by comparing hashes.
2. Runs that share an anchor but differ as a whole may still share single windows. Their texts
   go into suffix arrays: each batch is sorted, scanned against the levels built so far, and
   levels of equal size are merged, so a text is merged a logarithmic number of times.
3. The repeated windows are gathered per document and cut out.

Runs travel in packed blocks, one per bucket of anchors. Copies inside a block are settled
before they travel, so a passage shared by very many documents stays cheap.

A short line that very many documents share would bring all their differing runs to one bucket. Such hot
anchors are found on a sample, and their runs are cut into single windows. Each of these is dealt by its own
hash and settled like a whole run, so equal windows still meet. The sample only decides how work is
spread: what is found does not depend on it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.blocks import joined_bytes, text_blocks
from parcelwise.session import stage_table

# The search takes about 90 bytes for each byte of a block, in every Python worker of an executor.
BLOCK_BYTES = 1 << 18
HELD_RUNS = 1 << 18
BATCH_WINDOWS = 1 << 14
ANCHOR_BYTES = 32
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
RUN = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("print", "<i4"), ("at", "<i4"), ("n", "<i4")])
NO_ID = -(1 << 63)
HOT_RUNS = 1 << 16
SAMPLED = 64


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row, out=row))
    return out[0], out[1]


class RollingHash:
    """64-bit hashes of any substring of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << int(max(len(data), BLOCK_BYTES)).bit_length())
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=self.total[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.total[end] - self.total[start]) * self.down[start])

    def windows(self, width: int) -> np.ndarray:
        sums = self.total[width:] - self.total[:-width]
        return _mixed(sums * self.down[:len(sums)])


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (anchor hash, content hash, first window, windows).

    Windows never cross the text boundaries in ``offsets``. Of equal hashes in a window the
    leftmost is its anchor, so the choice depends on the window's bytes alone.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= width
    inside[offsets[:-1][long]] = 1
    np.add.at(inside, offsets[1:][long] - width + 1, -1)
    n = len(data) - width + 1
    if n <= 0 or not long.any():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    inside = np.cumsum(inside[:n], dtype=np.int8).astype(bool)
    anchor = min(ANCHOR_BYTES, width)
    rolling = RollingHash(data)
    grams = rolling.windows(anchor)
    ranked = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    span = width - anchor + 1
    table = np.concatenate([ranked, np.full(-len(ranked) % span, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    lowest = np.minimum(ahead[:n], behind[span - 1:span - 1 + n])
    change = np.concatenate([[True], lowest[1:] != lowest[:-1]])
    first = np.flatnonzero(inside & (change | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & np.concatenate([change[1:] | ~inside[1:], [True]]))
    at = (lowest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return grams[at], rolling.spans(first, last + width), first, last - first + 1


def split_runs(data: np.ndarray, width: int, runs: tuple[np.ndarray, ...], hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """``runs`` as from ``anchor_runs``, those with a ``hot`` anchor cut into windows with their own hash as anchor."""
    anchor, content, first, n = runs
    cut = np.isin(anchor, hot)
    if not cut.any():
        return runs
    count = n[cut]
    at = np.repeat(first[cut] - np.cumsum(count) + count, count) + np.arange(count.sum())
    own = RollingHash(data).spans(at, at + width)
    return tuple(np.concatenate([whole[~cut], single]) for whole, single in zip(runs, (own, own, at, np.ones_like(at))))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before; the first row counts as a change."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def settle(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort runs and tell them apart: (sorted runs, whole repeats, first of their content)."""
    runs = runs[np.lexsort([runs[k] for k in ("at", "print", "doc", "content", "anchor")])]
    new = _changes(runs["anchor"], runs["content"])
    same_place = ~_changes(runs["doc"], runs["print"], runs["at"]) & ~new  # a row that the table holds twice
    return runs[~same_place], ~new[~same_place], new[~same_place]


def merged(runs: np.ndarray) -> np.ndarray:
    """Runs of the same kind, with those that follow each other in a text made one."""
    runs = runs[np.lexsort([runs[k] for k in ("at", "print", "doc")])]
    if len(runs):
        first = np.flatnonzero(_changes(runs["doc"], runs["print"], runs["at"] - np.cumsum(runs["n"]) + runs["n"]))
        n = np.add.reduceat(runs["n"], first)
        runs = runs[first]
        runs["n"] = n
    return runs


class SuffixLevels:
    """Sorted arrays of suffixes, cut at ``width`` bytes, in levels of doubling size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert a batch in text order; True for each suffix that was there before."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        seen = ~_changes(ranked)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, ranked), len(level) - 1)
            seen |= level[at] == ranked
        if not seen.all():
            self.levels.append(ranked[~seen])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)
        out = np.empty(len(seen), bool)
        out[order] = seen
        return out


def repeated_windows(pieces: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``pieces`` that occur in an earlier window: (piece number, offset in it).

    Only windows whose hash occurs twice enter the suffix arrays, which compare bytes.
    """
    data, offsets = joined_bytes(pieces)
    counts = np.diff(offsets) - width + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[piece] + at
    hashes = RollingHash(data).windows(width)[start]
    # equal windows stay together and in text order, so levels need hold no more than a few hashes' windows at a time
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    twice = np.append(ranked[1:] == ranked[:-1], False)
    twice[1:] |= twice[:-1]
    order, ranked = order[twice], ranked[twice]
    first = np.flatnonzero(_changes(ranked))
    # UTF-8 has no byte 255, so adding one leaves no zero byte, at which string comparison would stop
    views = np.lib.stride_tricks.sliding_window_view(data + np.uint8(1), width)
    seen = np.zeros(len(start), bool)
    for own in np.split(order, first[np.flatnonzero(np.diff(first // BATCH_WINDOWS)) + 1]):
        levels = SuffixLevels()
        for i in range(0, len(own), BATCH_WINDOWS):
            part = own[i:i + BATCH_WINDOWS]
            seen[part] = levels.add(np.ascontiguousarray(views[start[part]]).view(f"S{width}").ravel())
    return piece[seen], at[seen]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as ``_row`` beside their key: the id, and a hash of the text that tells repeated ids apart.

    Null ids may be many, too many for that short hash, so each gets a low number by another hash of its text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    no_id = F.lit(NO_ID) + F.pmod(F.xxhash64(text), F.lit(1 << 40))
    return docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(id_col).cast("long"), no_id).alias("_doc"),
                       F.hash(text).alias("_print"), text.alias("_text"))


def hot_anchors(keyed: DataFrame, width: int, hot_runs: int, sampled: int) -> np.ndarray:
    """Anchors that more than about ``hot_runs`` different runs share, judged on one in ``sampled`` texts."""
    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "_text", BLOCK_BYTES):
                anchor, content, _, _ = anchor_runs(*joined_bytes(block.column("_text")), width)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], ["anchor", "content"])

    some = keyed.where(F.pmod(F.xxhash64("_doc", "_print"), F.lit(sampled)) == 0).select("_text")
    runs = some.mapInArrow(anchors_of, "anchor long, content long").distinct().groupBy("anchor").count()
    found = runs.where(F.col("count") * sampled > hot_runs).select("anchor").collect()
    return np.array([r.anchor for r in found], np.int64).view(np.uint64)


def repeated_runs(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text",
                  hot_runs: int = HOT_RUNS, sampled: int = SAMPLED) -> DataFrame:
    """Windows that start with an earlier string: (``_doc``, ``_print``, ``at``, ``n``), n windows from byte ``at``."""
    keyed = _keyed(docs.select(id_col, text_col), id_col, text_col).select("_doc", "_print", "_text")
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_anchors(keyed, width, hot_runs, sampled)

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            runs, again, _ = settle(np.concatenate(held))
            held.clear()
            # repeats found here are final; they travel apart, dealt by document
            done = merged(runs[again])
            runs = np.concatenate([runs[~again], done])
            again = np.arange(len(runs)) >= len(runs) - len(done)
            to = np.where(again, -1 - runs["doc"] % buckets, (runs["anchor"] % np.uint64(buckets)).astype(np.int64))
            order = np.argsort(to, kind="stable")
            runs, to = runs[order], to[order]
            cuts = np.flatnonzero(_changes(to)).tolist() + [len(to)]
            return pa.RecordBatch.from_arrays(
                [pa.array(to[cuts[:-1]], pa.int64()), pa.array([runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["bucket", "runs"])

        for batch in batches:
            for block in text_blocks(batch, "_text", BLOCK_BYTES):
                data, offsets = joined_bytes(block.column("_text"))
                anchor, content, first, n = split_runs(data, width, anchor_runs(data, offsets, width), hot)
                row = np.searchsorted(offsets, first, "right") - 1
                runs = np.empty(len(first), RUN)
                runs["anchor"], runs["content"], runs["n"] = anchor, content, n
                runs["doc"] = np.asarray(block.column("_doc"))[row]
                runs["print"] = np.asarray(block.column("_print"))[row]
                runs["at"] = first - offsets[row]
                held.append(runs)
                if sum(map(len, held)) >= HELD_RUNS:
                    yield packed()
        if sum(map(len, held)):
            yield packed()

    def judged(group: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(group.column("runs").to_pylist()), RUN)
        if group.column("bucket")[0].as_py() < 0:
            again, open_ = np.ones(len(runs), bool), np.zeros(len(runs), bool)
        else:
            runs, again, new = settle(runs)
            anchors = np.cumsum(_changes(runs["anchor"])) - 1
            open_ = new & (np.bincount(anchors, weights=new)[anchors] > 1)
        told = again | open_
        runs = runs[told]
        return pa.table({"_doc": runs["doc"], "_print": runs["print"], "at": runs["at"], "n": runs["n"],
                         "bucket": (runs["anchor"] % np.uint64(buckets)).astype(np.int32), "again": again[told]})

    packed_runs = keyed.mapInArrow(runs_of, "bucket long, runs binary")
    told = stage_table(packed_runs.groupBy("bucket").applyInArrow(
        judged, "_doc long, _print int, at int, n int, bucket int, again boolean"), "runs")

    def scanned(group: pa.Table) -> pa.Table:
        group = group.sort_by([(k, "ascending") for k in ("_doc", "_print", "at")])
        group = group.filter(pa.array(_changes(*[np.asarray(group.column(k)) for k in ("_doc", "_print", "at")]))).combine_chunks()
        piece, at = repeated_windows(group.column("piece").combine_chunks(), width)
        new = _changes(piece, at - np.arange(len(at))) if len(at) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        rows = group.select(["_doc", "_print", "at"]).take(piece[first])
        start = np.asarray(rows.column("at")) + at[first]
        return pa.table({"_doc": rows.column("_doc"), "_print": rows.column("_print"), "at": start.astype(np.int32),
                         "n": np.diff(np.append(first, len(at))).astype(np.int32)})

    pieces = (told.where("not again").join(keyed, ["_doc", "_print"])
              .select("bucket", "_doc", "_print", "at",
                      F.substring(F.col("_text").cast("binary"), F.col("at") + 1, F.col("n") + width - 1).alias("piece")))
    partial = pieces.groupBy("bucket").applyInArrow(scanned, "_doc long, _print int, at int, n int")
    return told.where("again").select("_doc", "_print", "at", "n").union(partial)


def without_repeats(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text",
                    hot_runs: int = HOT_RUNS, sampled: int = SAMPLED, as_text: bool = False) -> DataFrame:
    """Cut every byte out of ``docs`` that a string of ``width`` bytes from earlier on covers.

    Adds to the columns of ``docs``: ``kept`` (the bytes left, in order; with ``as_text`` a string, without
    characters that lost a part), ``n_removed`` and
    ``n_spans`` (the maximal runs of removed bytes). "Earlier" means in a document with a smaller
    id, or further up in the same one. Strings are judged on the input, and never cross documents.

    A null text counts as empty; a null id comes before all others. Texts under one id are
    told apart by a hash of the text, which also orders them; rows that repeat both id and
    text get the same result and are no repeats of each other. An empty table gives an empty
    result. Columns of ``docs`` that bear an added name are replaced. ``hot_runs`` and ``sampled``
    (see ``hot_anchors``) change how the work is spread, not the result.
    """
    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        ends = runs.offsets.to_pylist()
        first, count = (np.asarray(runs.values.field(k), dtype=np.int64) for k in ("at", "n"))
        kept, removed, spans = [], [], []
        for text, a, b in zip(texts, ends, ends[1:]):
            data = text.as_buffer()
            # sorted apart, starts and ends still bound the same covered stretches
            start, end = np.sort(first[a:b]), np.sort(first[a:b] + count[a:b] + width - 1)
            if b > a:
                head = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                start, end = start[head], end[np.append(head[1:], b - a) - 1]
            edges = zip([0, *end.tolist()], [*start.tolist(), len(data)])
            left = b"".join([data[i:j] for i, j in edges])
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            removed.append(int((end - start).sum()))
            spans.append(len(start))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    runs = (repeated_runs(docs, width, id_col, text_col, hot_runs, sampled).groupBy("_doc", "_print")
            .agg(F.collect_list(F.struct("at", "n")).alias("_runs")))
    return (_keyed(docs, id_col, text_col).join(runs, ["_doc", "_print"], "left")
            .withColumn("_cut", cut("_text", F.coalesce("_runs", F.expr("cast(array() as array<struct<at:int,n:int>>)"))))
            .select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in ("kept", "n_removed", "n_spans")], "_cut.*"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every text in ``documents`` without its repeated passages, as sizes and a checksum."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
