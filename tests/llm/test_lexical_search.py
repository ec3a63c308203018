import math
import re
from collections import Counter

import numpy as np
import pytest

from parcelwise.llm import lexical_search
from parcelwise.llm.lexical_search import LETTERS, benchmark_matches, ranked_documents


def terms_of(text):
    return re.findall(LETTERS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, keep=50):
    """Score every document for every item, without an index."""
    docs = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    docs = [(doc_id, c, c.total()) for doc_id, c in docs if c]
    total, holding = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    texts = {}
    for item_id, text in items:
        texts.setdefault(item_id, set()).update(terms_of(text))
    rows = set()
    for item_id, terms in texts.items():
        scored = []
        for doc_id, c, n in docs:
            m = 50 + 50 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:keep], 1)}
    return rows


def ranked(df):
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_scoring_of_all_documents(spark, data_root, name):
    read = lambda table, key: [(r[key], r.text) for r in spark.read.parquet(f"{data_root}/{name}/{table}.parquet").collect()]
    got = ranked(benchmark_matches(spark, f"{data_root}/{name}"))
    assert got == plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id")) and got


@pytest.mark.parametrize("limits", [{}, {"QUERY_TERMS": 20, "LEAF_DOCS": 2}, {"TRIE_POSTINGS": 50}])
def test_any_block_size_gives_the_same_ranking(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(1, 41) / 820))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(300)] + [(1000 + i, "w39 w38 w0") for i in range(100)]
    docs += [(5, "w39, W39!"), (5, "w39, W39!"), (None, "w1 w2"), (7, None), (8, ""), (9, "Über ÜBER w3" * 2000)]
    items = [(i, text(6)) for i in range(12)] + [(3, "w0 über"), (20, None), (21, "--"), (22, "absent"), (None, "w2")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert ranked(ranked_documents(*frames, keep=20)) == plain_ranking(docs, items, 20)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0 == ranked_documents(docs, items.limit(0)).count()
