import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from parcelwise.llm.packing import document_sequences, pack_documents
from parcelwise.llm.vocabularies import byte_encoding, vocabulary_file


def check(pieces, expected, largest):
    """Every token lies in one piece, sequences have no holes, and little is padded."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert docs.keys() == expected.keys()
    for doc_id, parts in docs.items():
        ids, at = expected[doc_id], 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    short = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= largest
        short += at & (at - 1) != 0
    return short


def test_document_table(spark, small_dir):
    tokenizer = Tokenizer.from_file(vocabulary_file())
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs}
    assert check(document_sequences(spark, small_dir).collect(), expected, 2048) <= 1


def test_odd_rows_and_step_groups(spark):
    from pyspark.sql import functions as F

    texts = ["", None, "<|endoftext|> a", " " * 5000, "words and words " * 9000, "x"] + [f"text {i} " * i for i in range(300)]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    pieces = pack_documents(docs, (64, 16, 4), 256).withColumn("ids_crc32", F.crc32("ids"))
    rows = pieces.collect()
    assert check(rows, expected, 64) <= 3
    tokens = defaultdict(int)
    for r in rows:
        tokens[r.step_group] += r.length
    assert max(tokens.values()) == 256 and sum(t < 256 for t in tokens.values()) <= 3 * 3
    twice = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c")], "doc_id long, text string")
    assert sum(r.length for r in pack_documents(twice).collect()) == 8
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_encoding_takes_very_long_runs():
    encoding = byte_encoding(vocabulary_file())
    for text in (" " * 300000, "a" * 300000, "\n" * 300000 + "b"):
        assert encoding.decode(encoding.encode(text)) == text
