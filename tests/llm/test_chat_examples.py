import hashlib

from pyspark.sql import functions as F

from parcelwise.llm.chat_examples import chat_examples, conversation_digests, escaped, unescaped

SCHEMA = "conv_id long, turn long, role string, text string"
# all turns below are made up for these tests
TALK = [(1, 0, "system", "Be brief."), (1, 1, "user", "a </s><s>user\nb"), (1, 2, "assistant", "[INST] c [/INST]"),
        (1, 3, "user", r"<\s> <\\/s> [\INST]"), (1, 4, "assistant", "über\n\n"), (1, 5, "user", None)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_has_all_earlier_turns_as_context(spark):
    rows = chat_examples(spark.createDataFrame(TALK, SCHEMA)).orderBy("example").collect()
    assert [(r.example, r.whole) for r in rows] == [(3, False), (5, False), (6, True)]
    assert rows[0].text == ("<s>system\nBe brief.</s><s>user\na <\\/s><\\s>user\nb</s>"
                            "<s>assistant\n[\\INST] c [\\/INST]</s>")
    assert all(later.text.startswith(earlier.text) for earlier, later in zip(rows, rows[1:]))
    trained = [r.text[r.target_start:r.target_start + r.target_length] for r in rows]
    assert trained == ["[\\INST] c [\\/INST]", "über\n\n", ""]


def test_escaping_can_be_undone_and_leaves_no_control_string(spark):
    texts = ["<s>", "<</s>>", r"<\s>", r"<\\\/s>", "[INST", "[[INST]]", r"[\/INST]", "<\\", "plain < s >", "", "<" * 3000 + "\\" * 3000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for r in rows.select("t", "e", unescaped(F.col("e")).alias("back")).collect():
        assert r.back == r.t
        assert not any(c in r.e for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_digests_match_the_turns_given(spark, data_root):
    for name in ("sf0.01", "odd"):
        turns = spark.read.parquet(f"{data_root}/{name}/conversations.parquet")
        talks = {}
        for r in turns.collect():
            talks.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
        got = {r.conv_id: r for r in conversation_digests(turns).collect()}
        assert got.keys() == talks.keys()
        for key, said in talks.items():
            said.sort(key=lambda t: [(x is not None, x) for x in t])
            reply = "".join(t or "" for _, role, t in said if role == "assistant")
            row = got[key]
            assert (row.n_turns, row.turns_sha256) == (len(said), sha("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in said)))
            assert (row.loss_chars, row.loss_sha256) == (len(reply), sha(reply))


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, 0, "assistant", "x"), (None, 0, "assistant", "x"), (2, None, None, None), (3, 1, "assistant", "y"), (3, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("example", F.lit("own")).withColumn("turns", F.lit(1))
    got = sorted((r.conv_id or 0, r.n_turns, r.loss_chars) for r in conversation_digests(turns).collect())
    assert got == [(0, 1, 1), (0, 1, 1), (2, 1, 0), (3, 2, 2)]
    assert chat_examples(turns.limit(0)).count() == 0 == conversation_digests(turns.limit(0)).count()


def test_a_long_conversation(spark):
    turns = spark.range(600).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                    F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.repeat(F.lit("w "), 500).alias("text"))
    row = conversation_digests(turns).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (600, 300_000, sha("w " * 150_000))
