"""Rule-based quality filter: counts per text, and a likelihood ratio against trusted text.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two
multinomials are estimated over the buckets: one from documents marked as good, one from the
whole corpus. A text is judged by its mean log ratio of the two, so long and short texts
meet the same threshold. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
BUCKETS = 1 << 14
PRIOR = 0.05
LEAST_RATIO = -0.12
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _hashed(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row as ``_row``, with the plain measures of its text and the hashes of its words and word pairs.

    Words end at ASCII white space. The last word pairs with nothing, which gives a pair of its own. Each
    step copies its rows, so the words themselves are hashed at once and not carried on.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # splitting at one plain character is several times faster than at a pattern
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]+", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = docs.select(
        F.struct("*").alias("_row"), F.transform(words, lambda w: F.xxhash64(w)).alias("_hashes"), lines.alias("_lines"),
        F.char_length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    return rows.select("_row", "_hashes", _joined("_hashes", 1).alias("_pairs"), "word_chars", "n_symbols",
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))


def _joined(hashes: str, step: int) -> Column:
    """Hash each entry together with the one ``step`` places further on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Replace ``_fours``, hashes of each four words, by the count of words in windows of eight found twice or more."""
    repeats = lambda name: F.size(F.array_distinct(name)) < F.size(name)
    # windows are built only for texts that repeat four words, and sorted only for those that repeat eight
    windows = F.when(repeats("_fours"), F.slice(_joined("_fours", 4), 1, F.greatest(F.size("_fours") - WINDOW + 1, F.lit(0))))
    ranked = F.when(repeats("_windows"), F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    again = F.filter("_ranked", lambda x, i: F.coalesce(x.w == F.get("_ranked", i - 1).w, F.lit(False))
                     | F.coalesce(x.w == F.get("_ranked", i + 1).w, F.lit(False)))
    covered = F.aggregate(F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW)))),
                          F.lit(0), lambda a, b: a + b)
    return (rows.withColumn("_windows", windows).drop("_fours").withColumn("_ranked", ranked).drop("_windows")
            .withColumn("_starts", F.sort_array(F.transform(again, lambda x: x.i))).drop("_ranked")
            .withColumns({"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"), "_row_id": F.monotonically_increasing_id()})
            .drop("_starts"))


def bucket_log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log ratio of trusted to corpus frequency for each bucket of words and word pairs.

    ``trusted`` holds the ids of documents known to be good. The trusted distribution counts all of these, and the
    corpus distribution counts every document. Only the sums per bucket reach the driver. A share ``PRIOR`` of the
    corpus distribution is mixed into the trusted one, which bounds the ratio of unseen words at any
    corpus size. Without trusted documents every ratio is zero.
    """
    # hashed in partitions of ids at every table size, so the plan never changes as the table grows
    good_ids = (trusted.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
                .withColumn("_good", F.lit(1)).hint("shuffle_hash"))
    # a bucket number takes two bytes, which makes those of a text smaller than the text
    numbers = F.transform(F.concat("_hashes", "_pairs"), lambda h: _bucket(h).cast("short"))
    grams = (_hashed(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
             .select("_row._id", numbers.alias("_buckets")))
    # a plain explode would have Spark hash every text a second time, to drop those without words before the join
    counts = (grams.join(good_ids, "_id", "left").select("_good", F.explode_outer("_buckets").alias("bucket")).where("bucket is not null")
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("_good").alias("good")).collect())
    corpus, good = ([0] * BUCKETS for _ in range(2))
    for row in counts:
        corpus[row.bucket], good[row.bucket] = row.corpus, row.good
    if not any(good):
        return [0.0] * BUCKETS
    total, trust = sum(corpus), sum(good)
    return [round(math.log((1 - PRIOR) * g / trust * total / c + PRIOR), 6) if c else 0.0 for g, c in zip(good, corpus)]


def judged(docs: DataFrame, ratios: list[float], text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the measures, ``base_failed``, ``log_ratio`` and ``kept`` to ``docs``, replacing columns of these names.

    ``base_failed`` marks texts of fewer than 20 words or with over 30% of their words in repeated windows.
    ``log_ratio`` is the mean over the text's words of the ratios of the word and of the pair it opens. A
    text is kept if it meets the base rules and its ratio reaches ``least_ratio``. A null text counts
    as empty and is never kept. Repeated rows get equal results, and an empty table gives an empty result.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate(F.concat("_hashes", "_pairs"), F.lit(0.0), lambda a, h: a + F.get(table, _bucket(h)))
    n_words = F.size("_hashes").cast("long")
    rows = _hashed(docs, text_col).select(
        "_row", "word_chars", "n_symbols", "n_dup_lines", n_words.alias("n_words"), _joined("_pairs", 2).alias("_fours"),
        F.when(n_words > 0, total / n_words).otherwise(0.0).alias("log_ratio"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    added = [*MEASURES, "base_failed", "log_ratio", "kept"]
    return (_with_repeated_words(rows).withColumn("base_failed", base)
            # the row id is never negative; as Spark moves no filter below it, a filter on the verdict doesn't compute the measures anew
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio) & (F.col("_row_id") >= 0))
            .select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in added], *added))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that ``labels`` marks as good."""
    return spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every row of ``documents``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return judged(docs, bucket_log_ratios(docs, good_documents(spark, folder)))
