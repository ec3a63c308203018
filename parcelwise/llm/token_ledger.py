"""Running token totals by source, language and tokenizer version, kept up to date by changes.

A ledger is a folder of two Parquet tables: ``entries``, the signed subtotals of each batch, and ``commits``,
one row for each batch whose entries are complete. Totals are sums of complete entries, so texts counted before are
never read again.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.vocabularies import BYTE_BPE, byte_encoding, vocabulary_file
from parcelwise.session import checkpoint_dir, removed_at_exit, stage_table

COMMITS = "batch string, attempt string"
ENTRIES = f"{COMMITS}, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(tokenizer: str):
    """UDF from a text to its number of tokens under a byte-level BPE file in ``TOKENIZER_DIR``; zero for null."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoding = byte_encoding(vocabulary_file(tokenizer))
        return pa.array([len(encoding.encode_to_numpy(t.as_py() or "", allowed_special="all")) for t in texts], pa.int64())

    return count


def counted(docs: DataFrame, tokenizers: tuple[str, ...] = (BYTE_BPE,), text_col: str = "text") -> DataFrame:
    """Replace the text of ``docs`` by ``tokenizer`` and ``tokens``, one row for each tokenizer. A null text has no tokens."""
    counts = F.array(*[F.struct(F.lit(t).alias("tokenizer"), token_count(t)(F.col(text_col)).alias("tokens")) for t in tokenizers])
    others = [c for c in docs.columns if c not in (text_col, "tokenizer", "tokens")]
    return docs.select(*others, F.inline(counts))


def _table(spark: SparkSession, ledger: str, name: str, schema: str) -> DataFrame:
    """A table of the ledger, empty as long as nothing was written."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(ledger, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(ledger: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the ledger; False if the batch is there already.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``tokens`` and ``sign``: 1 for a document that comes in, -1 for one that
    goes. A revised count is two changes, the old count with -1 and the new one with 1. A batch that stopped
    half-way, even while its files were published, counts for nothing and can be run again. Null sources and languages have totals of their own, null counts are zero, and
    changes with a null sign are ignored. Repeated rows count each time. A batch without changes is committed like others.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    if not _table(spark, ledger, "commits", COMMITS).where(F.col("batch") == batch).isEmpty():
        return False
    sign = F.col("sign").cast("long")
    (changes.where("sign is not null").groupBy("source", "lang", "tokenizer")
     .agg(F.sum(sign).alias("documents"), F.sum(sign * F.coalesce("tokens", F.lit(0))).alias("tokens"))
     .select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "source", "lang", "tokenizer", "documents", "tokens")
     .write.mode("append").parquet(os.path.join(ledger, "entries")))
    # one row is one file, which appears whole or not at all
    (spark.range(1, numPartitions=1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
     .write.mode("append").parquet(os.path.join(ledger, "commits")))
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches, without empty groups.

    If two runs committed the same batch at once, one of them counts.
    """
    complete = _table(spark, ledger, "commits", COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (_table(spark, ledger, "entries", ENTRIES).join(complete, ["batch", "attempt"], "left_semi")
            .groupBy("source", "lang", "tokenizer")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of ``documents`` after toxic ones are withdrawn: one batch of all texts, one of withdrawals."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "source", "lang", "text")
    toxic = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic = 1").select("doc_id")
    counts = stage_table(counted(docs), "counts")
    ledger = removed_at_exit(spark, os.path.join(checkpoint_dir(spark), f"token-ledger-{uuid.uuid4().hex}"))
    commit(ledger, "load", counts.withColumn("sign", F.lit(1)))
    commit(ledger, "withdraw-toxic", counts.join(toxic, "doc_id", "left_semi").withColumn("sign", F.lit(-1)))
    return totals(spark, ledger)
