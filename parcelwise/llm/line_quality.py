"""Document quality from the quality of its lines, with a conditional random field.

Each line is described by what it and its two neighbours look like. The field labels lines as good or
bad in context; a document's score is the expected share of good text, weighted by line length.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.blocks import joined_bytes, text_blocks
from parcelwise.llm.chain_field import fit, marginals
from parcelwise.llm.labelled import held_out, sample_texts
from parcelwise.llm.repeated_passages import RollingHash

BLOCK_BYTES = 2 << 20
GOOD_SCORE = 0.7
SPACES = b" \t\n\x0b\x0c\r"
#: Kinds of bytes whose share of a line is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~={}[]\\_", b"!?", b"|", b".,;:'\"()-", SPACES]


def _member(kind: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(kind)] = True
    return table


def _distinct_share(owner: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Per owner, distinct hashes as a share of all; one for an owner without any."""
    keys = hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    total = np.bincount(owner, minlength=count)
    return np.where(total > 0, np.bincount(owner[first], minlength=count) / np.maximum(total, 1), 1.0)


class Lines:
    """The lines of a block of texts: features, lengths, and the text each belongs to."""

    def __init__(self, texts: pa.Array):
        data, offsets = joined_bytes(texts)
        breaks = np.flatnonzero(data == 10)
        # a text of n line breaks has n + 1 lines; an empty text has one empty line
        start = np.concatenate([offsets[:-1], breaks + 1])
        self.text = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1])
        order = np.lexsort([start, self.text])
        start, self.text = start[order], self.text[order]
        self.starts = np.append(True, self.text[1:] != self.text[:-1])[:len(start)]
        last = np.append(self.starts[1:], True)[:len(start)]
        end = np.where(last, offsets[self.text + 1], np.append(start[1:], 0)[:len(start)] - 1)
        self.length = end - start
        size = np.maximum(self.length, 1)
        shares = []
        for kind in KINDS:
            total = np.concatenate([[0], np.cumsum(_member(kind)[data], dtype=np.int32)])
            shares.append((total[end] - total[start]) / size)
        rolling = RollingHash(data)
        blank = _member(SPACES)[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        opens = np.flatnonzero(~blank & (edge[:-1] | np.append(True, blank[:-1])[:len(data)]))
        closes = np.flatnonzero(~blank & (edge[1:] | np.append(blank[1:], True)[:len(data)])) + 1
        line = np.searchsorted(start, opens, "right") - 1
        words = np.bincount(line, minlength=len(start))
        same_line = _distinct_share(line, rolling.spans(opens, closes), len(start))
        full = np.flatnonzero(words > 0)
        same_text = _distinct_share(self.text[full], rolling.spans(start[full], end[full]), len(texts))
        own = np.stack([*shares, np.log1p(words) / 5, self.length / np.maximum(words, 1) / 20, same_line, same_text[self.text],
                        words == 0], axis=1).clip(0, 3)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:][~self.starts[1:]] = own[:-1][~self.starts[1:]]
        after[:-1][~self.starts[1:]] = own[1:][~self.starts[1:]]
        self.features = np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.features @ weights

    def gradient(self, change: np.ndarray) -> np.ndarray:
        return self.features.T @ change


class LineModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray


def fit_lines(sample: list[tuple[str, int]]) -> LineModel | None:
    """Learn from whole texts marked 1 (good) or 0; each line takes the mark of its text. None without texts."""
    if not sample:
        return None
    lines = Lines(pa.array([t for t, _ in sample], pa.string()))
    labels = np.array([int(label) for _, label in sample])[lines.text]
    return LineModel(*fit(lines, lines.features.shape[1], labels, lines.starts, 2, rounds=300))


def with_line_quality(docs: DataFrame, model: LineModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts, to ``docs`` (replacing a column of that name).

    A null or empty text counts as one empty line. Without a model every score is 0.5.
    """
    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK_BYTES):
            if model is None:
                out.append(np.full(block.num_rows, 0.5))
                continue
            lines = Lines(block.column("text"))
            found, _ = marginals(lines.scores(model.weights), lines.starts, model.transitions)
            weight = np.maximum(lines.length, 1)
            good = np.bincount(lines.text, found[:, 1] * weight, block.num_rows)
            out.append((good / np.bincount(lines.text, weight, block.num_rows)).clip(0, 1))
        return pa.array(np.concatenate(out or [[]]), pa.float64())

    return docs.withColumn("score", predict(F.col(text_col)))


def document_scores(spark: SparkSession, folder: str, rows: int = 2000, longest: int = 20_000) -> DataFrame:
    """Quality score of every text in ``documents``, learned from at most ``rows`` labelled texts outside the held-out quarter."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    scored = with_line_quality(docs, fit_lines(sample_texts(docs, labels, rows, longest)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
