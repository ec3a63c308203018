"""Language of texts, word by word, with a conditional random field.

Each word is described by its byte n-grams with marked ends (which cover its affixes) and by its
place in a lexicon of frequent training words. The field adds learned transitions
between the languages of neighbouring words, so a text may switch language inside.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.blocks import joined_bytes, text_blocks
from parcelwise.llm.chain_field import fit, marginals
from parcelwise.llm.labelled import held_out, sample_own_labels

GRAMS = (2, 3, 4)
GRAM_BUCKETS = 1 << 15
LEXICON_COUNT = 5
BLOCK_BYTES = 2 << 20
UNKNOWN = "und"


class WordFeatures:
    """Features of the words of texts, held once for each distinct word."""

    def __init__(self, words: pa.Array, lexicon: np.ndarray):
        coded = words.dictionary_encode()
        self.word = np.asarray(coded.indices)
        marked = pc.binary_join_element_wise("^", coded.dictionary, "$", "")
        data, offsets = joined_bytes(marked)
        self.count, owner = len(marked), np.repeat(np.arange(len(marked)), np.diff(offsets))
        value, ids, owners = np.zeros(len(data), np.uint64), [], []
        for n in range(1, max(GRAMS) + 1):
            value = value[:len(data) - n + 1] << np.uint64(8) | data[n - 1:]
            if n in GRAMS:
                inside = owner[:len(value)] == owner[n - 1:]
                ids.append(((value[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64))
                owners.append(owner[:len(value)][inside])
        place = (np.arange(len(data)) - offsets[owner]).astype(np.uint64)
        terms = (data + np.uint64(1)) * (np.uint64(2) * place + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        terms ^= terms >> np.uint64(29)
        self.hashes = np.add.reduceat(terms * np.uint64(0x9E3779B97F4A7C15), offsets[:-1]) if len(data) else np.zeros(0, np.uint64)
        at = np.searchsorted(lexicon, self.hashes)
        known = lexicon[np.minimum(at, len(lexicon) - 1)] == self.hashes if len(lexicon) else np.zeros(self.count, bool)
        ids.append(GRAM_BUCKETS + np.where(known, at, len(lexicon)))
        owners.append(np.arange(self.count))
        self.ids, self.owner = np.concatenate(ids), np.concatenate(owners)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.owner, w[self.ids], self.count) for w in weights.T], axis=1)[self.word]

    def gradient(self, change: np.ndarray) -> np.ndarray:
        by_word = (np.bincount(self.word, c, self.count) for c in change.T)
        return np.stack([np.bincount(self.ids, w[self.owner], self.size) for w in by_word], axis=1)


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case runs of letters of all texts, and where each text's words begin and end."""
    letters = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " "), " ")
    lists = pc.split_pattern(letters, " ")
    sizes = np.where(np.asarray(pc.binary_length(letters)) > 0, np.asarray(pc.list_value_length(lists)), 0)
    words = lists.flatten()
    return words.filter(pc.greater(pc.binary_length(words), 0)), np.concatenate([[0], np.cumsum(sizes)])


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Learn from texts of known language.

    The texts follow one another as a single sequence, so that the field sees languages change.
    """
    languages = sorted({label for _, label in sample})
    words, ends = text_words(pa.array([t for t, _ in sample], pa.string()))
    if not len(words):
        return LanguageModel(languages[:0], np.zeros(0, np.uint64), np.zeros((0, 0)), np.zeros((0, 0)))
    labels = np.repeat([languages.index(label) for _, label in sample], np.diff(ends))
    plain = WordFeatures(words, np.zeros(0, np.uint64))
    lexicon = np.unique(plain.hashes[np.bincount(plain.word, minlength=plain.count) >= LEXICON_COUNT])
    design = WordFeatures(words, lexicon)
    design.size = GRAM_BUCKETS + len(lexicon) + 1
    starts = np.arange(len(words)) == 0
    return LanguageModel(languages, lexicon, *fit(design, design.size, labels, starts, len(languages)))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language`` (``lang_pred`` and ``score``) to ``docs``, replacing a column of that name.

    A text's language is the one with the most expected words, and its score their share.
    A text that is null or has no letter gets ``und`` and score zero, as does every text if the model has seen no language.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK_BYTES):
            words, ends = text_words(block.column("text"))
            size = np.diff(ends)
            best, share = np.full(len(size), -1), np.zeros(len(size))
            if len(words) and model.languages:
                starts = np.zeros(len(words), bool)
                full = size > 0
                starts[ends[:-1][full]] = True
                found, _ = marginals(WordFeatures(words, model.lexicon).scores(model.weights), starts, model.transitions)
                mean = np.add.reduceat(found, ends[:-1][full]) / size[full, None]
                best[full], share[full] = mean.argmax(axis=1), mean.max(axis=1)
            names += [model.languages[b] if b >= 0 else UNKNOWN for b in best]
            scores.append(np.minimum(share, 1.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                          ["lang_pred", "score"])

    return docs.withColumn("language", predict(F.col(text_col)))


def document_languages(spark: SparkSession, folder: str, rows: int = 500, longest: int = 20_000) -> DataFrame:
    """Language of every text in ``documents``, learned from at most ``rows`` texts outside the held-out quarter."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text", "lang")
    model = fit_languages(sample_own_labels(docs, "lang", rows, longest))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "language.*")
