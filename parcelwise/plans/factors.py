"""Text weights and latent factors: TF-IDF, PCA, truncated SVD of dense and binary inputs.

Every job fits on distinct priced listings and outputs one row per distinct
priced listing (split 'train', row_id = listing_id) and per open listing
(split 'test', row_id = id). Fitting is one or two aggregations whose
results are small (a vocabulary, a feature-by-feature matrix); applying the
fit is a per-row expression, so neither side of the output is shuffled.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators import decomposition as D
from parcelwise.operators import encoders as E
from parcelwise.operators.tags import TAG_COLUMNS, TAG_PREFIXES, parse_tags
from parcelwise.session import stage_table
from parcelwise.sources.tables import listing_splits

OUT = ["split", "row_id"]

# ---------------------------------------------------------------------------
# TF-IDF

# Runs of two or more letters, digits (any script) or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(*columns: str) -> Column:
    """Lower-cased word tokens of the columns joined by one space, nulls as empty."""
    doc = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))
    return F.regexp_extract_all(doc, F.lit(WORD_PATTERN), 0)


def fit_tfidf(train: DataFrame, tokens: str, top: int) -> tuple[list[str], list[float]]:
    """Vocabulary (top terms by total count, ties by code point) and smoothed idf."""
    words = train.select(F.explode(tokens).alias("w"))
    vocab = [r["w"] for r in words.groupBy("w").count()
             .orderBy(F.col("count").desc(), F.col("w").asc()).limit(top).collect()]
    if not vocab:
        return [], []
    hits = [F.sum(F.array_contains(tokens, v).cast("long")).alias(f"_d{i}") for i, v in enumerate(vocab)]
    row = train.agg(F.count(F.lit(1)).alias("_n"), *hits).first()
    n = row["_n"]
    idf = [math.log((1 + n) / (1 + row[f"_d{i}"])) + 1 for i in range(len(vocab))]
    return vocab, idf


def _term_count(tokens: str, term: str) -> Column:
    return (F.size(tokens) - F.size(F.array_remove(tokens, term))).cast("double")


def tfidf_features(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("building_name", "full_address"),
                   top: int = 20) -> DataFrame:
    """L2-normalised TF-IDF weights of the most frequent words, one row per listing and term."""
    df = listing_splits(spark, base_dir, list(columns), k=None).select(*OUT, word_tokens(*columns).alias("tok"))
    df = stage_table(df, "tokens")  # texts are cut into words once
    vocab, idf = fit_tfidf(df.where(E.is_train()), "tok", top)
    raw = [_term_count("tok", v) * F.lit(w) for v, w in zip(vocab, idf)]
    # each step reads the finished column of the one before, so a word is counted once per listing
    df = df.select(*OUT, F.array(*raw).cast("array<double>").alias("_raw"))
    df = df.withColumn("_norm", F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda total, r: total + r * r)))
    weights = F.transform("_raw", lambda r: F.when(F.col("_norm") > 0, r / F.col("_norm")).otherwise(F.lit(0.0)))
    terms = F.array(*[F.lit(v) for v in vocab]) if vocab else F.array().cast("array<string>")
    pairs = F.arrays_zip(terms.alias("term"), weights.alias("weight"))
    return df.select(*OUT, F.explode(pairs).alias("_p")).select(*OUT, "_p.term", "_p.weight")


TFIDF_FEATURES_SQL = r"""
WITH d AS (
  SELECT 'train' AS split, listing_id AS row_id,
         regexp_extract_all(lower(coalesce(building_name, '') || ' ' || coalesce(full_address, '')), '[\pL\pN_]{2,}') AS tok
  FROM (SELECT DISTINCT listing_id, building_name, full_address FROM home_listings)
  UNION ALL
  SELECT 'test', id, regexp_extract_all(lower(coalesce(building_name, '') || ' ' || coalesce(full_address, '')), '[\pL\pN_]{2,}')
  FROM open_listings),
t AS (SELECT * FROM d WHERE split = 'train'),
w AS (SELECT unnest(tok) AS w FROM t),
v AS (SELECT w AS term, count(*) AS c FROM w GROUP BY w ORDER BY c DESC, term LIMIT 20),
n AS (SELECT count(*) AS n FROM t),
df AS (SELECT v.term, count(*) FILTER (WHERE list_contains(t.tok, v.term)) AS df FROM v, t GROUP BY v.term),
idf AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM df, n),
r AS (SELECT d.split, d.row_id, idf.term,
             len(list_filter(d.tok, lambda x: x = idf.term)) * idf.idf AS raw FROM d, idf),
nr AS (SELECT split, row_id, sqrt(sum(raw * raw)) AS nrm FROM r GROUP BY split, row_id)
SELECT r.split, r.row_id, r.term, CASE WHEN nrm > 0 THEN raw / nrm ELSE 0.0 END AS weight
FROM r JOIN nr USING (split, row_id)
"""

# ---------------------------------------------------------------------------
# Dense PCA and SVD

FACTOR_COLUMNS = ["lat", "lon", "house_area"]


def _standardized_inputs(spark: SparkSession, base_dir: str, columns: list[str]):
    df = listing_splits(spark, base_dir, columns, k=None)
    fitted = E.fit_mean_std(df, columns)
    return df, E.standardized(columns, fitted)


def fit_components(spark: SparkSession, base_dir: str, columns: list[str], k: int):
    """Standardised inputs, the Gram matrix of training rows, and its top eigenpairs."""
    df, z = _standardized_inputs(spark, base_dir, columns)
    gram, n = D.dense_gram(df.where(E.is_train()), z)
    k = min(k, len(columns))
    values, vectors = D.top_eigen(gram, len(columns))
    return df, z, values, vectors, k, n


def pca_features(spark: SparkSession, base_dir: str, columns: list[str] | None = None, k: int = 2) -> DataFrame:
    """First k principal components of the standardised columns.

    Standardised training columns have mean zero, so their covariance is the
    Gram matrix over n and shares its eigenvectors.
    """
    columns = columns or FACTOR_COLUMNS
    df, z, _, vectors, k, _ = fit_components(spark, base_dir, columns, k)
    return df.select(*OUT, *D.project(z, vectors[:, :k], [f"pc{i + 1}" for i in range(k)]))


def explained_variance(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                       k: int = 2) -> DataFrame:
    """Share of the total variance that each of the first k components keeps."""
    columns = columns or FACTOR_COLUMNS
    _, _, values, _, k, _ = fit_components(spark, base_dir, columns, k)
    values = np.clip(values, 0.0, None)
    total = float(values.sum())
    ratios = [float(v / total) if total > 0 else 0.0 for v in values[:k]]
    rows = [(i + 1, r, float(sum(ratios[: i + 1]))) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def svd_features(spark: SparkSession, base_dir: str, columns: list[str] | None = None, k: int = 2) -> DataFrame:
    """Truncated SVD of the standardised columns, without centring of its own."""
    columns = columns or FACTOR_COLUMNS
    df, z, _, vectors, k, _ = fit_components(spark, base_dir, columns, k)
    return df.select(*OUT, *D.project(z, vectors[:, :k], [f"svd{i + 1}" for i in range(k)]))


# ---------------------------------------------------------------------------
# Sparse binary SVD


def binary_svd(df: DataFrame, codes: str, k: int, out: str) -> DataFrame:
    """Fit on training rows of a code-array column; add the factor array ``out`` to every row."""
    vocabulary, loadings = D.code_loadings(df.where(E.is_train()), codes, k)
    if not vocabulary:
        return df.withColumn(out, F.array().cast("array<double>"))
    return D.project_codes(df, codes, vocabulary, loadings, out)


def multi_hot_svd(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Latent factors of each listing's cleaned tag set."""
    df = listing_splits(spark, base_dir, TAG_COLUMNS, k=None)
    df = df.select(*OUT, parse_tags(TAG_COLUMNS, TAG_PREFIXES).alias("tags"))
    return binary_svd(df, "tags", k, "svd").select(*OUT, "svd")


ONE_HOT_COLUMNS = ["rosen_name1", "eki_name1", "madori_kind_all"]


def one_hot_codes(columns: list[str], missing: str = "_") -> Column:
    """One 'column=value' code per column; null and empty text become ``missing``."""
    def code(c):
        v = F.col(c).cast("string")
        return F.concat(F.lit(f"{c}="), F.when(v.isNull() | (v == ""), F.lit(missing)).otherwise(v))
    return F.array(*[code(c) for c in columns])


def one_hot_svd(spark: SparkSession, base_dir: str, columns: list[str] | None = None, k: int = 10) -> DataFrame:
    """Latent factors of one-hot codes of several categorical columns at once."""
    columns = columns or ONE_HOT_COLUMNS
    df = listing_splits(spark, base_dir, columns, k=None)
    df = df.select(*OUT, one_hot_codes(columns).alias("codes"))
    return binary_svd(df, "codes", k, "f").select(*OUT, "f")
