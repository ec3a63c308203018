import numpy as np
import pyarrow as pa

from parcelwise.llm.line_quality import Lines, document_scores, fit_lines, with_line_quality


def test_lines_of_texts():
    lines = Lines(pa.array(["a b a\n\nxyz", None, "", "\n", "ab"]))
    assert lines.text.tolist() == [0, 0, 0, 1, 2, 3, 3, 4]
    assert lines.length.tolist() == [5, 0, 3, 0, 0, 0, 0, 2]
    assert lines.starts.tolist() == [True, False, False, True, True, True, False, True]
    assert np.isfinite(lines.features).all()


def test_held_out_ranking(spark, sf_dir):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = document_scores(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    good, bad = ([r.score for r in rows if r.held_out and truth.get(r.doc_id) == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.85
    assert np.mean([g >= 0.7 for g in good]) > 0.95


def test_odd_texts(spark):
    good, bad = "A calm line of plain words.\nAnother one follows here.", "BUY!!! NOW!!! $$$ ### CHEAP!!!\nWIN!!! $$$ &&& ***"
    model = fit_lines([(good, 1), (bad, 0)] * 10)
    texts = [good, bad, None, "", f"{bad}\n{good}\n{good}", good * 5000]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, score int")
    scores = [r.score for r in with_line_quality(docs, model).collect()]
    assert scores[0] > 0.9 > scores[4] > scores[1] < 0.1 and scores[5] > 0.9 and all(0 <= s <= 1 for s in scores)
    assert scores[2] == scores[3]
    assert with_line_quality(docs.limit(0), model).count() == 0
    assert {r.score for r in with_line_quality(docs, fit_lines([])).collect()} == {0.5}
