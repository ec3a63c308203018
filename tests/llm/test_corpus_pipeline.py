import random
import time

import corpus_pipeline
from parcelwise.llm.secret_scan import with_secrets


def test_stages_take_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    began, tables = time.time(), [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(corpus_pipeline.stage_table(stage(spark, tables[-1], sf_dir)))
    assert time.time() - began < 120
    assert all(t.columns == docs.columns for t in tables[:-1])
    counts = [t.count() for t in tables]
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.5 * counts[0]
    length = lambda t: t.selectExpr("sum(length(text))").first()[0]
    assert length(tables[3]) < length(tables[2])
    assert with_secrets(tables[4]).where("size(secrets) > 0").count() == 0 < with_secrets(tables[3]).where("size(secrets) > 0").count()
    assert tables[5].select("doc_id").distinct().count() == counts[4]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    words = lambda seed: " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=60))
    rows = [(None, words(1)), (None, words(2)), (None, words(2)), (5, words(3)), (5, words(3)), (5, words(4)), (7, words(5)), (None, words(5)),
            (8, words(5)), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    want = [(None, words(1)), (None, words(2)), (5, words(3)), (5, words(4)), (7, words(5)), (9, None)]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_other_columns_pass_through_all_stages(spark, small_dir):
    """Made-up rows whose columns bear names that the stages use themselves."""
    words = lambda seed, n=80: " ".join("".join(random.Random(seed * 1000 + i).choices("abcdefghij", k=6)) for i in range(n))
    shared = words(99, 30)
    texts = [None, "", "short", words(1), words(2) + " " + shared, words(3) + " " + shared, words(1), words(4) + " password=hunter2hunter2", words(5, 60_000)]
    rows = [(i if i != 3 else None, t, f"k{i}", i * 10, f"s{i}", i * 1.5, [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Kept string, n_words int, secrets string, _row double, _others array<int>")
    others = {r[2]: r[2:] for r in rows}
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = corpus_pipeline.stage_table(stage(spark, table, small_dir))
            assert table.columns == docs.columns and table.dtypes == docs.dtypes, name
            assert all(tuple(r)[2:] == others[r.Kept] for r in table.collect()), name
        packed = corpus_pipeline.pack_sequences(spark, table, small_dir)
        assert packed.select("doc_id").distinct().count() == table.count()


def test_repeats_and_secrets_are_cut_beside_clashing_columns(spark):
    shared = "shared words that come twice " * 6
    docs = spark.createDataFrame([(1, "a " + shared, 1, "x"), (2, "b " + shared, 2, "y"), (3, "password=hunter2hunter2", 3, "z"), (4, None, 4, None)],
                                 "doc_id long, text string, n_chars int, kept string")
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut[2].text.startswith("b") and len(cut[2].text) < 10 and cut[2].n_chars == len(cut[2].text) and cut[2].kept == "y"
    assert cut[4].text == "" and cut[4].n_chars == 0
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert "hunter2" not in masked[3].text and masked[3].kept == "z" and masked[4].text is None


def test_tasks_need_one_python_worker(spark):
    """Every further Python step of a stage takes a worker of its own, and its memory, in each task."""
    docs = spark.createDataFrame([(1, "some words", 10)], "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.mask_secrets):
        plan = stage(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
