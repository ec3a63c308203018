import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from parcelwise.llm.components import smallest_reachable
from parcelwise.llm.near_duplicates import close_links, near_duplicate_groups, text_fingerprint
from tests.llm.groups import roots

SCHEMA = "doc_id long, text string, fp string, component_id int"


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("cell_rows", [7, 16384])
def test_links_connect_all_close_fingerprints(spark, cell_rows):
    rng = random.Random(3)
    fps = {0}
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 40])):
            fps.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << bit
    fps = sorted(map(signed, fps))
    near = [(a, b) for a, b in combinations(fps, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = close_links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4, cell_rows).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in links)
    assert roots(fps, [(r.a, r.b) for r in links]) == roots(fps, near)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (100, 101), (300, 200)]
    want = {n: r for n, r in roots({x for p in links for x in p}, links).items() if n != r}
    got = smallest_reachable(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == want
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_spark_hashes(spark):
    words = "One two Three four five six".split()
    low = [w.lower() for w in words]
    shingles = [" ".join(low[i:i + 4]) for i in range(3)]
    hashes = [r[0] & (1 << 64) - 1 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert text_fingerprint("\n".join(words), 4) == signed(want)
    assert text_fingerprint(" \t\n", 4) == text_fingerprint(None, 4) == 0


def test_groups_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30000))
    rows = [(5, "A b c d e", "x", 1), (3, "a  B c\nd e", None, 2), (9, None, None, None), (8, "", None, None),
            (7, long, None, None), (6, long + " end", None, None), (5, "A b c d e", "x", 1), (2, "other words here", "", 0),
            (None, "lone text", None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.component_id) for r in got}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 6), (6, 6), (2, 2), (None, None)}
    assert {r.fingerprint for r in got if r.doc_id in (8, 9)} == {"0" * 16}
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    prints = {r.doc_id: text_fingerprint(r.text, 4) for r in docs.collect()}
    near = [(a, b) for a, b in combinations(sorted(prints), 2)
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == roots(prints, near)
