"""Deliveries of listings as CSV files, read under a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.session import output_dir, stage_table
from parcelwise.sources.tables import LISTING_SCHEMA

REJECTED = "_rejected_record"


def read_delivery(spark: SparkSession, path: str, declared: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of the CSV files under ``path`` that fit ``declared``, and the text of those that do not.

    Every file opens with a header line, which has to name exactly the declared columns in their order; otherwise the job fails. A record
    is rejected whole if any field does not fit its type, or if it has too few or too many fields. Text comes back unchanged, white
    space and line breaks included; an empty field is null. Records end in a line feed, and quotes inside quoted text are doubled.

    The files are parsed once, into a staged table that both results are read from. A file with line breaks inside its records cannot be
    split, so large deliveries should come as many files.
    """
    parsed = (spark.read.schema(T.StructType([*declared.fields, T.StructField(REJECTED, T.StringType())]))
              .options(header=True, enforceSchema=False, multiLine=True, lineSep="\n", quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED,
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, columnPruning=False).csv(path))
    parsed = stage_table(parsed, "delivery")
    rejected = F.col(REJECTED).isNotNull()
    return parsed.where(~rejected).drop(REJECTED), parsed.where(rejected).select(F.col(REJECTED).alias("record"))


def import_listings(spark: SparkSession, path: str, declared: T.StructType = LISTING_SCHEMA, out_dir: str | None = None) -> DataFrame:
    """Import a delivery of listing files. Rejected records are written, as they were, to ``rejected`` in the output folder."""
    fitting, rejected = read_delivery(spark, path, declared)
    rejected.write.parquet(os.path.join(out_dir or output_dir(spark, "listing_import"), "rejected"))
    return fitting
