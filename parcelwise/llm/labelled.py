"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents, chosen by a checksum of the id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int, longest: int) -> list[tuple[str, object]]:
    """At most ``rows`` pairs of text and label, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``. Held-out documents, null texts and labels, and texts of over ``longest``
    characters are left out, which bounds what reaches the driver.
    """
    known = labels.select("doc_id", "label").where("label is not null").where(~held_out())
    # more ids than rows are picked, since some of their texts are unsuitable
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows)
    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .where(F.char_length("text") <= longest).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows))
    return [(r.text, r.label) for r in found.select("text", "label").collect()]


def sample_own_labels(docs: DataFrame, label_col: str, rows: int, longest: int) -> list[tuple[str, object]]:
    """At most ``rows`` pairs of a text and the label in the same row, labels taking turns, so that rare ones are in the sample.

    Held-out documents, null texts and labels, and texts of over ``longest`` characters are left out. Rows
    that repeat both text and id count once. Rows are picked by a hash, whatever their order.
    """
    label = F.col(label_col).alias("label")
    known = (docs.where(~held_out()).select("text", label, F.xxhash64("doc_id", "text").alias("print"))
             .where((F.char_length("text") <= longest) & F.col("label").isNotNull()))
    turn = F.row_number().over(Window.partitionBy("label").orderBy("print"))
    picked = (known.select("label", "print").distinct().withColumn("turn", turn).where(F.col("turn") <= rows)
              .orderBy("turn", "print", "label").limit(rows))
    found = known.join(F.broadcast(picked), ["label", "print"]).groupBy("turn", "print", "label").agg(F.max("text").alias("text"))
    return [(r.text, r.label) for r in found.orderBy("turn", "print", "label").collect()]
