from collections import Counter

import numpy as np

from parcelwise.llm.piece_sampling import PIECE_BPE, document_pieces, lattice, mixed, with_sampled_pieces
from parcelwise.llm.vocabularies import vocabulary_file


def segmentations(pieces, text, at=0):
    if at == len(text):
        yield (), 1.0
    for end in range(at + 1, len(text) + 1):
        i = pieces.pieces.get(text[at:end])
        if i is not None:
            for rest, more in segmentations(pieces, text, end):
                yield (i, *rest), pieces.weights[i] * more


def test_draws_follow_the_weights():
    pieces = lattice(vocabulary_file(PIECE_BPE), 0.5)
    want = dict(segmentations(pieces, " then"))
    n = 40000
    drawn = Counter(tuple(x.tolist()) for x in pieces.sample(["then"] * n, mixed(np.arange(n, dtype=np.uint64))))
    total = sum(want.values())
    assert drawn.keys() <= want.keys()
    assert all(abs(drawn[s] / n - w / total) < 0.015 for s, w in want.items())


def test_odd_texts_decode_and_repeat(spark):
    texts = ["", None, "  two  spaces ", "snow ☃ ▁ \U0001f600 ▁x", "line\nbreak\ttab", "a" * 3000, "word " * 20000, "é\x00ü", " "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, "", "y"), (None, "a", "z")], "doc_id long, text string, sampled string")
    run = lambda df, seed: sorted((r.doc_id or -1, r.text or "", r.sampled.pieces or []) for r in with_sampled_pieces(df, seed).collect())
    assert all(r.sampled.lossless for r in with_sampled_pieces(docs).collect())
    assert run(docs, 1) == run(docs.repartition(5), 1) != run(docs, 2)
    assert with_sampled_pieces(docs.limit(0)).count() == 0


def test_document_table(spark, small_dir):
    rows = document_pieces(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(r.lossless and r.n_pieces == len(r.pieces) for r in rows)
