import numpy as np
import pyarrow.parquet as pq

from parcelwise.llm.vector_search import block_pairs, embedding_neighbours, nearest_vectors


def brute(ids, vectors, query, k):
    scores = (vectors * vectors[ids == query][0]).sum(axis=1)
    keep = ids != query
    order = np.lexsort([ids[keep], -scores[keep]])[:k]
    return list(zip(ids[keep][order].tolist(), scores[keep][order].tolist()))


def test_recall_on_the_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids, vectors = np.array(table["vec_id"]), np.array(table["embedding"].to_pylist(), np.float32).astype(np.float64)
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert found.keys() == set(ids[ids % 20 == 0].tolist())
    hits = 0
    for query, rows in found.items():
        want = brute(ids, vectors, query, 20)
        assert sorted(rows) == list(range(1, 21))
        got = [rows[i] for i in range(1, 21)]
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len({v for v, _ in want} & {v for v, _ in got})
    assert hits >= 0.9 * 20 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 1.0], 1), (2, [2.0, 1.0], 1), (3, None, 1), (4, [0.0, 0.0], 1), (5, [nan, 1.0], 1), (6, [inf, 1.0], 1),
            (7, [1.0, None], 1), (8, [1.0, 2.0, 3.0], 1), (None, [1.0, 1.0], 1), (9, [-3.0, 0.5], 1), (1, [2.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    got = nearest_vectors(table, table.where("vec_id in (0, 4, 8)"), 20).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 9, -3.0)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_blocks_and_copies_agree_with_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 6)) * rng.uniform(0.5, 2, (600, 1))
    vectors[200:400] = vectors[200]
    ids = np.arange(600)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), 5, block_rows=150).collect()
    hits = sum((r.vec_id, r.score) in set(brute(ids, vectors, r.query_id, 5)) for r in got)
    assert len(got) == 60 and hits >= 54


def test_no_task_holds_all_queries(spark):
    ids = spark.range(1000)
    dealt = block_pairs(ids, 1000, ids, 1000, 100)
    for table in dealt:
        sizes = [r["count"] for r in table.groupBy("query_block", "block").count().collect()]
        assert len(sizes) == 100 and max(sizes) < 150
    asked, rows = (t.withColumnRenamed("id", n) for t, n in zip(dealt, "ab"))
    met = asked.join(rows, ["query_block", "block"])
    assert met.count() == met.select("a", "b").distinct().count() == 1000 * 1000


def test_many_queries_agree_with_brute_force(spark):
    vectors = np.random.default_rng(6).normal(size=(400, 6))
    ids = np.arange(400)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table, 5, block_rows=150).collect()
    hits = sum((r.vec_id, r.score) in set(brute(ids, vectors, r.query_id, 5)) for r in got)
    assert len(got) == 2000 and hits >= 1800
