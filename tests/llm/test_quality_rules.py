import re

from parcelwise.llm.quality_rules import BUCKETS, bucket_log_ratios, document_quality, judged


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    places = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def measured(rows):
    return [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]


def test_measures_of_odd_texts(spark):
    base = "a b c d e f g h i j"
    texts = [None, "", " \t\n\x0b", "é ü # x", f"{base} {base} k", "x " * 40, f"{base}\n\n{base}\nq\n{base}", "\tone\rtwo  three\n",
             "w1 w2 w3 " + " ".join(map(str, range(50000))), "a b c d a b c d a b c d a b c d"]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, kept string, _hashes int")
    rows = sorted(judged(docs, [0.0] * BUCKETS).collect(), key=lambda r: r.doc_id)
    assert measured(rows) == [measures(t) for t in texts]
    assert [r.kept for r in rows] == [measures(t)[0] >= 20 and 100 * measures(t)[4] <= 30 * measures(t)[0] for t in texts]
    assert judged(spark.createDataFrame([], docs.schema), [0.0] * BUCKETS).count() == 0


def test_ratio_separates_trusted_text(spark):
    good = " ".join(f"word{i % 37} of" for i in range(60))
    bad = " ".join(f"win{i % 41}!! now" for i in range(60))
    docs = spark.createDataFrame([(i, good if i % 3 else bad) for i in range(60)] + [(None, good)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(60) if i % 3 == 1] + [(None,), (1,)], "doc_id long")
    ratios = bucket_log_ratios(docs, trusted)
    by_text = {r.text: r.log_ratio for r in judged(docs, ratios).collect()}
    assert by_text[good] > 0 > -0.5 > by_text[bad]
    assert bucket_log_ratios(docs, trusted.limit(0)) == [0.0] * BUCKETS


def test_document_table(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = document_quality(spark, sf_dir).collect()
    assert len(rows) == len(texts) and measured(rows) == [measures(texts[r.doc_id]) for r in rows]
    kept = {q: [r.kept for r in rows if quality.get(r.doc_id) == q and not r.base_failed] for q in (0, 1)}
    assert sum(kept[1]) >= 0.99 * len(kept[1]) and sum(kept[0]) <= 0.2 * len(kept[0])


def test_every_trusted_document_counts(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('common word', id) as text")
    assert bucket_log_ratios(docs, docs.select("doc_id")) == [0.0] * BUCKETS
