import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from parcelwise.llm import repeated_passages as rp
from parcelwise.llm.blocks import joined_bytes, text_blocks
from parcelwise.llm.repeated_passages import SuffixLevels, anchor_runs, document_passages, hot_anchors, split_runs, without_repeats


def brute(rows, width):
    """Per (id, text) in id order: bytes left, bytes removed and removed runs."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            part = data[i:i + width]
            if part in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(part)
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (left, sum(gone), len([r for r in bytes(gone).split(b"\0") if r]))
    return out


def results(df):
    return {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in df.collect()}


@pytest.mark.parametrize("width", [20, 100])
def test_matches_brute_force(spark, width):
    rng = random.Random(width)
    parts = ["".join(rng.choices("abcdé ", k=rng.choice([15, 60, 180]))) for _ in range(25)]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 6))) + "".join(rng.choices("xyzö\n", k=30))) for i in range(80)]
    rows += [(100, "ab" * 300), (101, "c" + "ab" * 200), (102, "é" * 150), (103, None), (104, ""), (105, rows[3][1]), (-7, rows[5][1])]
    got = results(without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width))
    assert got == brute(rows, width)


def test_levels_find_every_earlier_suffix():
    rng = np.random.default_rng(5)
    values = np.char.mod("k%04d", rng.integers(0, 900, 3000)).astype("S8")
    levels, seen, old = SuffixLevels(), [], set()
    for i in range(0, len(values), 70):
        seen += levels.add(values[i:i + 70]).tolist()
    for value, told in zip(values.tolist(), seen):
        assert told == (value in old)
        old.add(value)
    sizes = [len(x) for x in levels.levels]
    assert sum(sizes) == len(old) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_odd_rows(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=130))
    schema = "doc_id long, text string, at string, n int, _runs int, kept_too string"
    rows = [(4, passage, "x", 1, 2, None), (4, passage, "x", 1, 2, None), (None, passage + "!", None, None, None, None),
            (9, "see " + passage + " end", "", 0, 0, ""), (9, "another text under a used id", None, 1, 1, None)]
    got = without_repeats(spark.createDataFrame(rows, schema)).collect()
    left = sorted((r.doc_id or 0, bytes(r.kept).decode(), r.n_removed) for r in got)
    assert left == [(0, passage + "!", 0), (4, "", 130), (4, "", 130), (9, "another text under a used id", 0), (9, "see  end", 130)]
    assert got[0].kept_too is None or got[0].kept_too == ""
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0


def test_document_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = brute([(r.doc_id, r.text) for r in docs.collect()], 100)
    got = {r.doc_id: (r.kept_sha256, r.n_removed, r.n_spans, r.n_bytes) for r in document_passages(spark, small_dir).collect()}
    assert got == {d: (hashlib.sha256(k).hexdigest(), n, s, len(k) + n) for d, (k, n, s) in want.items()}


def test_a_line_in_many_texts_is_spread_and_still_settled(spark):
    rng = random.Random(8)
    line, passage = ("".join(rng.choices("abcdefgh ", k=k)) for k in (90, 140))
    around = lambda: "".join(rng.choices("abcdefgh ", k=150))
    rows = [(i, around() + (passage if i % 9 == 0 else line + line[:i % 5]) + around()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert results(without_repeats(docs, hot_runs=20, sampled=1)) == results(without_repeats(docs)) == brute(rows, 100)

    data = np.frombuffer("".join(t for _, t in rows).encode(), np.uint8)
    runs = anchor_runs(data, np.cumsum([0] + [len(t) for _, t in rows]), 100)
    hot = hot_anchors(docs.selectExpr("doc_id as _doc", "0 as _print", "text as _text"), 100, 20, 1)
    most = lambda anchor, content: np.unique(np.unique(np.stack([anchor, content]), axis=1)[0], return_counts=True)[1].max()
    assert most(*runs[:2]) > 200 and most(*split_runs(data, 100, runs, hot)[:2]) <= 20


def test_search_of_a_large_batch_takes_little_memory():
    letters = np.random.default_rng(5).integers(97, 123, (64, 50_000)).astype(np.uint8)  # texts made up for this test
    batch = pa.record_batch({"text": [row.tobytes().decode() for row in letters]})
    rp._powers.cache_clear()
    tracemalloc.start()
    for block in text_blocks(batch, "text", rp.BLOCK_BYTES):
        rp.anchor_runs(*joined_bytes(block.column("text")), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
