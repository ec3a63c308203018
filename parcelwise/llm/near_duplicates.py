"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Fingerprints are mapped to bit counts per two-bit segment. The Manhattan distance of two
count vectors never exceeds the bit distance of the fingerprints, so close fingerprints lie
close in that space. The space is cut into blocks of segments; two vectors at distance k
agree wholly on at least two of k + 2 blocks, which gives the cells of a grid. Fingerprints
that share a cell are compared by their count vectors and then bit by bit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.blocks import text_blocks
from parcelwise.llm.components import smallest_reachable
from parcelwise.session import stage_table

SEED = 42
LOW_BITS = 0x5555555555555555
BLOCK_BYTES = 1 << 20
LAST_ID = (1 << 63) - 1


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed integer.

    Letters A-Z are lower-cased and words are split at ASCII white space. A bit is set if
    more than half of the shingle hashes have it. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text",
                 carried: tuple[str, ...] = ()) -> DataFrame:
    """One row (``doc_id``, ``fp``) per row of ``docs``, with the ``carried`` columns of type long."""
    columns = ["doc_id", *carried]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                found = [text_fingerprint(t, shingle_words) for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*map(block.column, columns), pa.array(found, pa.int64())], [*columns, "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), *carried, F.col(text_col).alias("text")).mapInArrow(
        run, ", ".join(f"{c} long" for c in [*columns, "fp"]))


def segment_counts(fp):
    """Bit counts of the 32 two-bit segments, in unary: 00, 01 or 11 for none, one or two bits.

    In this form the Manhattan distance of two count vectors is the number of differing bits.
    Works on Spark columns of type long.
    """
    either = fp.bitwiseOR(F.shiftrightunsigned(fp, 1)).bitwiseAND(F.lit(LOW_BITS))
    each = fp.bitwiseAND(F.shiftrightunsigned(fp, 1)).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(each, 1))


def grid_masks(max_bits: int) -> list[int]:
    """Bit masks of the grid's axes: each pair of the ``max_bits + 2`` blocks of segments."""
    edges = [round(i * 32 / (max_bits + 2)) * 2 for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(fp: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every fingerprint of a cell to all it can reach there.

    Walks outwards from one fingerprint at a time and never revisits those already
    reached, so a dense group gives one link per member instead of all its pairs.
    """
    out, left = [], np.arange(1, len(fp))
    front = [0]
    while len(left):
        if not front:
            front, left = [left[0]], left[1:]
            continue
        at = front.pop()
        near = np.bitwise_count(counts[left] ^ counts[at]) <= max_bits
        near[near] = np.bitwise_count(fp[left[near]] ^ fp[at]) <= max_bits
        found = left[near]
        if len(found):
            out.append((np.full(len(found), fp[at]), fp[found]))
            front.extend(found.tolist())
            left = left[~near]
    return out


def _cell_links(fp: np.ndarray, counts: np.ndarray, cell: np.ndarray, max_bits: int, walk_from: int = 24):
    """Links within each cell; ``cell`` numbers the cells and is sorted."""
    sizes = np.bincount(cell)
    small = sizes[cell] < walk_from
    f, c, g = fp[small], counts[small], cell[small]
    out = []
    for step in range(1, walk_from):
        same = np.flatnonzero(g[step:] == g[:-step]) if len(g) > step else []
        if not len(same):
            break
        same = same[np.bitwise_count(c[same] ^ c[same + step]) <= max_bits]
        same = same[np.bitwise_count(f[same] ^ f[same + step]) <= max_bits]
        out.append((f[same], f[same + step]))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for k in np.flatnonzero(sizes >= walk_from):
        part = slice(starts[k], starts[k + 1])
        out += _spanning_links(fp[part], counts[part], max_bits)
    return out


def close_links(fps: DataFrame, max_bits: int, cell_rows: int = 16384) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` differing bits.

    ``fps`` has one column ``fp`` of distinct values. Links are complete up to
    reachability: two fingerprints within the distance are always connected through
    returned links, each of which joins two fingerprints within the distance.

    A cell with more than ``cell_rows`` members is cut into pieces, and every two pieces
    meet in a task of their own, so a hot cell is neither dropped nor held whole.
    """
    counts = segment_counts(F.col("fp"))
    cells = F.array(*[F.struct(F.lit(i).alias("axis"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(grid_masks(max_bits))])
    rows = fps.select("fp", counts.alias("counts")).select("fp", "counts", F.inline(cells))
    hot = (rows.groupBy("axis", "cell").count().where(F.col("count") > cell_rows)
           .select("axis", "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda j: F.struct(
        F.least(j, F.col("own")).alias("lo"), F.greatest(j, F.col("own")).alias("hi")))
    keys = ["axis", "cell", "lo", "hi"]
    rows = (rows.join(hot, ["axis", "cell"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
            .withColumn("own", own).select("axis", "cell", "fp", "counts", F.inline(meets))
            .repartition(*keys).sortWithinPartitions(*keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 6), np.int64)

        def linked(part: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[False], (part[1:, :4] != part[:-1, :4]).any(axis=1)])
            bits = np.ascontiguousarray(part[:, 4:].T).view(np.uint64)  # bits of signed values are counted without their sign
            pairs = _cell_links(bits[0], bits[1], np.cumsum(new), max_bits)
            a, b = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            part = np.stack([np.asarray(batch.column(k), dtype=np.int64) for k in (*keys, "fp", "counts")], axis=1)
            part = np.concatenate([held, part])
            last = np.flatnonzero((part[:, :4] != part[-1, :4]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = part[cut:]
            if cut:
                yield linked(part[:cut])
        if len(held):
            yield linked(held)

    return rows.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by chains of close pairs.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Null texts count as empty, and all
    texts without words share fingerprint zero. A null id stays null and never names a group
    unless the group has no other id. Repeated rows are returned as often as they come. An
    empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    prints = stage_table(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("low"))
    roots = smallest_reachable(close_links(prints.select("fp").distinct(), max_bits))
    rooted = (smallest.join(roots, smallest.fp == roots.node, "left")
              .select("fp", "low", F.coalesce("root", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return (prints.join(rooted.select("fp", "root"), "fp").join(named, "root")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of ``docs`` for every group of near-duplicates: the one with the smallest id.

    Rows are chosen by id and text, so null and repeated ids are no obstacle. A null id comes after all others. Texts
    under one id are ordered by a hash. Of rows that repeat both id and text, any one stands for all.
    """
    keyed = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("_id"),
                        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("_print"), F.col(text_col).alias("_text"))
    prints = stage_table(fingerprints(keyed, shingle_words, "_id", "_text", ("_print",)), "fingerprints")
    first = prints.groupBy("fp").agg(F.min(F.struct("doc_id", "_print")).alias("first"))
    roots = smallest_reachable(close_links(prints.select("fp").distinct(), max_bits))
    chosen = (first.join(roots, first.fp == roots.node, "left").groupBy(F.coalesce("root", "fp"))
              .agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("_id"), "first._print"))
    return keyed.drop("_text").dropDuplicates(["_id", "_print"]).join(chosen, ["_id", "_print"], "left_semi").select("_row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(folder, "documents.parquet")))
