from itertools import product

import numpy as np

from parcelwise.llm.chain_field import marginals
from parcelwise.llm.labelled import sample_own_labels
from parcelwise.llm.language_id import document_languages, fit_languages, with_language


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    lengths, k = [1, 5, 2, 7, 1, 1, 6], 3
    scores, transitions = rng.normal(size=(sum(lengths), k)) * 2, rng.normal(size=(k, k))
    starts = np.zeros(len(scores), bool)
    starts[np.cumsum([0, *lengths[:-1]])] = True
    found, pairs = marginals(scores, starts, transitions)
    want, want_pairs, at = np.zeros_like(scores), np.zeros((k, k)), 0
    for n in lengths:
        paths = list(product(range(k), repeat=n))
        mass = np.exp([sum(scores[at + i, y] for i, y in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for p, m in zip(paths, mass / mass.sum()):
            for i, y in enumerate(p):
                want[at + i, y] += m
            for a, b in zip(p, p[1:]):
                want_pairs[a, b] += m
        at += n
    assert np.allclose(found, want) and np.allclose(pairs, want_pairs)


def test_held_out_accuracy(spark, sf_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = document_languages(spark, sf_dir, rows=300).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    hits = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(hits) >= 0.97


def test_odd_texts_and_switching(spark):
    en, de = "the house and the garden with trees ", "das haus und der garten mit bäumen "
    model = fit_languages([(en * 9, "en"), (de * 9, "de"), (en * 4, "en"), (de * 5, "de")])
    texts = [en, de.upper(), None, "", "12 !? 34", en + de + de + de, en * 20000, "the"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, language int")
    rows = sorted(with_language(docs, model).collect(), key=lambda r: r.doc_id)
    assert [r.language.lang_pred for r in rows] == ["en", "de", "und", "und", "und", "de", "en", "en"]
    assert 0.6 < rows[5].language.score < 0.9 < rows[0].language.score
    assert with_language(docs.limit(0), model).count() == 0
    assert with_language(docs, fit_languages([])).where("language.lang_pred <> 'und'").count() == 0


def test_sample_keeps_each_text_with_its_own_label_and_finds_rare_ones(spark):
    rows = [(i % 5, f"common {i}", "en") for i in range(400)] + [(3, "rare", "de"), (3, "rare", "de"), (None, "no id", "fr")]
    rows += [(1, None, "en"), (1, "unlabelled", None), (1, "long " * 50, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = sample_own_labels(docs, "lang", 20, 100)
    assert len(sample) == len(set(sample)) == 20 and {("rare", "de"), ("no id", "fr")} <= set(sample)
    assert set(sample) <= {(t, lang) for _, t, lang in rows}
    assert sorted(sample) == sorted(sample_own_labels(docs.repartition(7), "lang", 20, 100))
    assert sample_own_labels(docs.limit(0), "lang", 20, 100) == []
