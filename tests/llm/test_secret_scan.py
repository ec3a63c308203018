import random
import re

import pytest
from pyspark.sql import functions as F

from parcelwise.llm.secret_scan import BASE_RULES, RULES, document_secrets, masked, trigram_query, with_secrets

# every credential below is made up for these tests
TEXTS = [
    'é Password: "abc123" and api_key=zz, TOKEN = a.b/c+d=e',
    "AKIA" + "A1B2" * 5 + " AKIA1234 " + "0123456789abcdef" * 2,
    "deadbeef" * 3 + "g" + "deadbeef" * 2 + " paſſword=notascii secret=token=longvalue",
    "ghp_" + "aB3" * 12 + " https://user:pass@host xoxb-1234567890-abc",
    "", None, "plain words about a password, and a token of thanks",
    "x " * 200000 + "secret:'hidden99'",
]
PATTERNS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
               r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def brute(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (p, g, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return [x[2] for x in sorted(found)]


def spans(row):
    return [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets]


def test_base_spans_match_plain_scans(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in with_secrets(docs).collect():
        kinds = {r.kind for r in BASE_RULES}
        assert [s for s in spans(row) if s.split(":")[0] in kinds] == brute(row.text)
    more = {s.kind for r in with_secrets(docs).where("doc_id = 3").collect() for s in r.secrets}
    assert {"code_host", "url_login", "chat_token"} <= more


def test_document_table(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = document_secrets(spark, sf_dir).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for row in rows:
        want = brute(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s.split(":")[0] in PATTERNS] == want
        assert row.n_assign + row.n_access + row.n_hex == len(want)


def test_queries_hold_for_matches():
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert trigram_query(r"AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert len(trigram_query(r"(ab|cd)ef?gh[0-9]+xyz")) == 2
    assert all(trigram_query(r.pattern) for r in RULES if r.kind not in ("hex", "code_host"))


@pytest.mark.parametrize("gap", ["\n", "\r\n", "\\n", " ", '"\n    "'])
@pytest.mark.parametrize("end", ["-----END RSA PRIVATE KEY-----", "", "-----BEGIN CERTIFICATE-----"])
def test_private_keys_are_masked_whole(spark, gap, end):
    # random letters stand in for a key
    lines = ["".join(random.Random(i).choices("ABCDEFGHabcdefgh0123+/", k=64)) for i in range(20)] + ["Qx7=="]
    for head in ([], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""][:3 if "\n" in gap and '"' not in gap else 0]):
        text = "before " + gap.join(["-----BEGIN RSA PRIVATE KEY-----", *head, *lines, end]) + "\n\n(after it)"
        docs = with_secrets(spark.createDataFrame([(text,)], "text string"))
        out = docs.select(masked("text", "secrets")).first()[0]
        assert out.startswith("before [secret]") and out.endswith("\n\n(after it)")
        assert not any(line[i:i + 5] in out for line in lines for i in range(len(line) - 4))


def test_a_named_key_header_hides_no_prose(spark):
    text = "A file starts with -----BEGIN PRIVATE KEY----- and then has base64 lines."
    assert with_secrets(spark.createDataFrame([(text,)], "text string")).select(masked("text", "secrets")).first()[0] == \
        "A file starts with [secret] and then has base64 lines."


def test_masking_and_odd_tables(spark):
    docs = with_secrets(spark.createDataFrame([(t, 1) for t in TEXTS], "text string, secrets int"))
    out = [r[0] for r in docs.select(masked("text", "secrets")).collect()]
    assert out[0] == 'é [secret]" and api_key=zz, [secret]' and out[4] == "" and out[5] is None and out[6] == TEXTS[6]
    again = with_secrets(spark.createDataFrame([(t,) for t in out], "text string"))
    assert again.where(F.size("secrets") > 0).count() == 0
    assert with_secrets(spark.createDataFrame([], "text string")).count() == 0


def test_a_long_run_of_letters_takes_linear_time(spark):
    # made-up login behind a run of letters that would take hours if every letter started a search
    text = "https://x.org " + "a" * 1_000_000 + " ftp://me:pw@host"
    found = with_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    assert [(s.kind, text[s.start:s.end]) for s in found if s.kind == "url_login"] == [("url_login", "ftp://me:pw@")]


def test_repeated_token_starts_take_linear_time(spark):
    # made-up tokens; the long run begins a token at every third letter, and none of these is one
    token = "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"
    text = "eyJ" * 300_000 + " " + "eyJ" * 300_000 + ".eyJ" + " (" + token + ") " + "eyJ.eyJ" * 100_000 + " x=" + token
    found = with_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    assert [text[s.start:s.end] for s in found if s.kind == "web_token"] == [token] * 2
