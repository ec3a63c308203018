from collections import Counter

from parcelwise.llm.token_ledger import commit, counted, document_token_totals, totals
from parcelwise.llm.vocabularies import byte_encoding, vocabulary_file


def count(text):
    return len(byte_encoding(vocabulary_file()).encode(text or "", allowed_special="all"))


def result(df):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in df.collect()}


def test_changes_add_up_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    make = lambda rows: counted(spark.createDataFrame(rows, "source string, lang string, text string, sign int, tokens int"))
    assert totals(spark, ledger).count() == 0
    first = make([("a", "en", "one two three", 1, 0), ("a", "en", "one two three", 1, 0), ("b", None, None, 1, None), (None, "de", "x", 1, 1), ("a", "en", "no sign", None, 1)])
    assert commit(ledger, "1", first) and not commit(ledger, "1", first)
    assert result(totals(spark, ledger)) == {("a", "en"): (2, 2 * count("one two three")), ("b", None): (1, 0), (None, "de"): (1, count("x"))}
    assert commit(ledger, "2", make([("a", "en", "one two three", -1, 0), ("a", "fr", "one, two and three", 1, 0), (None, "de", "x", -1, 0)]))
    assert result(totals(spark, ledger)) == {("a", "en"): (1, count("one two three")), ("a", "fr"): (1, count("one, two and three")), ("b", None): (1, 0)}
    assert commit(ledger, "3", make([])) and result(totals(spark, ledger))["a", "en"][0] == 1


def test_document_table(spark, small_dir):
    toxic = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect() if r.toxic == 1}
    docs, tokens = Counter(), Counter()
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        if r.doc_id not in toxic:
            docs[r.source, r.lang] += 1
            tokens[r.source, r.lang] += count(r.text)
    assert result(document_token_totals(spark, small_dir)) == {k: (n, tokens[k]) for k, n in docs.items()}


def test_half_published_batch_does_not_count(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    changes = spark.createDataFrame([(f"s{i}", "en", "t", 5, 1) for i in range(20)], "source string, lang string, tokenizer string, tokens int, sign int")
    # what a stop leaves behind: some entries of a batch, without its row in the table of commits
    (changes.limit(7).selectExpr("'1' as batch", "'lost' as attempt", "source", "lang", "tokenizer", "1L as documents", "5L as tokens")
     .write.parquet(f"{ledger}/entries"))
    assert totals(spark, ledger).count() == 0
    assert commit(ledger, "1", changes) and not commit(ledger, "1", changes)
    assert result(totals(spark, ledger)) == {(f"s{i}", "en"): (1, 5) for i in range(20)}
