"""A training corpus from raw documents: filter, de-duplicate, strip repeats, mask secrets, pack.

Each stage takes (spark, docs, sf_dir), works on all rows of ``docs`` and returns a DataFrame. ``run``
writes every stage's result as Parquet in the shared checkpoint folder and hands it to the next.
All stages accept an empty table, and columns besides ``doc_id`` and ``text`` pass through unchanged, whatever
their names; only ``n_chars`` follows the text.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import near_duplicates, packing, quality_rules, repeated_passages, secret_scan
from parcelwise.session import stage_table


def _sealed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns packed into one, where none can clash with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("_others"))


def _opened(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again. A new text takes the place of the old one, as does its length where the table has one."""
    columns = {c: F.col(f"_others.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if text is not None:
        rows = rows.withColumn("text", text)
        if "n_chars" in columns:
            columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[columns[c].alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, null and empty texts among them. Repeated rows share one verdict."""
    ratios = quality_rules.bucket_log_ratios(docs, quality_rules.good_documents(spark, sf_dir))
    return _opened(quality_rules.judged(_sealed(docs), ratios).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of every group of near-duplicates: that with the smallest id, a null id coming last.

    A row without near-duplicates stays, whatever its id. Rows that repeat an id are judged by their texts.
    """
    return near_duplicates.one_of_each_group(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier; a character cut in half goes too. A null text becomes empty."""
    cut = repeated_passages.without_repeats(_sealed(docs), as_text=True)
    return _opened(cut, docs, F.col("kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder. Every row stays; null texts stay null."""
    return _opened(_sealed(docs), docs, secret_scan.without_secrets()("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return reduce(lambda kept, stage: stage_table(stage[1](spark, kept, sf_dir), "corpus"), STAGES, docs)
