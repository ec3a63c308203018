import hashlib
import os
from bisect import bisect_left
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelwise.llm import token_alignment
from parcelwise.llm.token_alignment import TwoTokenizers, aligned_tokens, alignment_support, document_alignments, shared_ends
from parcelwise.llm.vocabularies import vocabulary_file

# made-up texts with control strings, odd spaces and bytes that the piece model changes
ODD = ["", None, "a", " ", "  a  b ", "x\r y\n\n  z\t\t", "</s> <s><|endoftext|>", "a▁b", "ﬁ 東京都 é é", "\x00\x1c a\x85 b　 c", "don't  DON'T 's",
       "9" * 500, "ab" * 3000, "🙂🙃 🙂", "\n", " \n ", "a  b", "word " * 300]


@pytest.fixture(scope="module")
def both():
    return TwoTokenizers(vocabulary_file(), vocabulary_file(token_alignment.PIECES))


@lru_cache
def plain_tokenizers():
    bpe = Tokenizer.from_file(vocabulary_file())
    bpe.encode_special_tokens = True
    return bpe, sentencepiece.SentencePieceProcessor(model_file=vocabulary_file(token_alignment.PIECES))


def plain_tokens(texts):
    """Ids and bytes of each text's tokens by both tokenizers, encoded whole."""
    bpe, model = plain_tokenizers()
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    for text in texts:
        if not text:
            yield [], []
            continue
        a = [(i, bytes(letters[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text))]
        same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
        yield (a, b) if same else ([], [])


def plain_support(texts):
    """Groups by walking along both sides, links by comparing byte ranges."""
    rows = []
    for sides in plain_tokens(texts):
        spans = []
        for side in sides:
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, lo, hi) for (i, _), lo, hi in zip(side, [0, *ends], ends)])
        shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        held = [{}, {}]
        for groups, side in zip(held, spans):
            for i, _, hi in side:
                groups.setdefault(bisect_left(shared, hi), []).append(str(i))
        groups = [",".join(held[0][g]) + "|" + ",".join(held[1][g]) for g in range(len(shared))]
        links, first = [], 0
        for i, lo, hi in spans[0]:
            while first < len(spans[1]) and spans[1][first][2] <= lo:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < hi:
                links.append((i, spans[1][k][0]))
                k += 1
        rows.append((len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    count, top = Counter(p for r in rows for p in set(r[3])), {}
    for (a, _), n in count.items():
        top[a] = max(n, top.get(a, 0))
    return [(n_a, n_b, n_groups, len(links), sum(count[p] == top[p[0]] for p in links), sum(count[p] for p in links), sha)
            for n_a, n_b, n_groups, links, sha in rows]


@given(st.lists(st.text(st.sampled_from(" \n\r\t.;a9é東'▁ \x1c") | st.characters(codec="utf-8"), max_size=40), max_size=5))
@settings(max_examples=300, deadline=None)
def test_encoding_by_words_equals_encoding_whole_texts(texts):
    both = token_alignment._tokenizers(vocabulary_file(), vocabulary_file(token_alignment.PIECES))
    for (a, b), (plain_a, plain_b) in zip(both.encode(texts), plain_tokens(texts)):
        assert a.tolist() == [i for i, _ in plain_a] and b.tolist() == [i for i, _ in plain_b]


@given(st.sets(st.integers(1, 200)), st.sets(st.integers(1, 200)))
@settings(max_examples=300, deadline=None)
def test_dividing_finds_every_shared_end(a, b):
    a, b = (np.array(sorted(x | {0, 201})) for x in (a, b))
    cuts_a, cuts_b = shared_ends(a, b, np.array([len(a) - 1]), np.array([len(b) - 1]))
    shared = sorted((set(a.tolist()) & set(b.tolist())) - {0})
    assert a[cuts_a].tolist() == b[cuts_b].tolist() == shared


@pytest.mark.parametrize("pairs_at_once", [1 << 20, 50])
def test_odd_texts_match_a_plain_alignment(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", pairs_at_once)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD + ODD[:5])], "doc_id long, text string, links string")
    rows = [tuple(r)[1:] for r in alignment_support(docs).orderBy("doc_id").collect()]
    assert rows == plain_support(ODD + ODD[:5])
    assert alignment_support(docs.limit(0)).count() == 0


def test_whole_table_matches_a_plain_alignment(spark, sf_dir):
    texts = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in document_alignments(spark, sf_dir).orderBy("doc_id").collect()] == plain_support([r.text for r in texts])


def test_groups_hold_all_tokens_and_cover_the_same_bytes(spark, both):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    for r in aligned_tokens(docs).collect():
        assert len(r.ends_a) == len(r.ends_b)
        assert (len(r.a), len(r.b)) == ((r.ends_a[-1], r.ends_b[-1]) if r.ends_a else (0, 0))
        for low_a, high_a, low_b, high_b in zip([0, *r.ends_a], r.ends_a, [0, *r.ends_b], r.ends_b):
            assert b"".join(both.bytes_a[i] for i in r.a[low_a:high_a]) == b"".join(both.bytes_b[i] for i in r.b[low_b:high_b]) != b""
