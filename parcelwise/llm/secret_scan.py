"""Credentials in texts, found through a trigram index.

Every match of a rule must contain certain substrings. Each rule's regular expression is turned into a
Boolean query over three-letter substrings. A task builds an inverted index of those trigrams
over a block of texts, combines the postings, and runs the expression on the texts that
remain. A rule without a required trigram runs on every text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from re import _constants as code
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelwise.llm.blocks import joined_bytes

BLOCK_ROWS = 512
ALTERNATIVES = 64


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of the group that holds the value."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What follows the first line of a private key: all up to its END line or, where that is missing, the base64 lines. The
#: last of these may have any length, so the word after a long one belongs to the key.
KEY_GAP = r"""(?:\\[nrt]|[\s"'`+,;>#*|\\])"""
KEY_BODY = (r"(?:(?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
            rf"|(?:{KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{KEY_GAP}*+[A-Za-z0-9+/=]{{20,}}+)++(?:{KEY_GAP}++[A-Za-z0-9+/=]++)?|)")
#: Formats of widely used credentials that the base rules do not name.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    # what follows the first part is checked once for each run of characters, so that a run that repeats eyJ takes linear time
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8})"
                      r"[A-Za-z0-9_-]*?eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    # only the start of a run of letters is tried, so that a long run takes linear time
    Rule("url_login", r"(?<![a-z])[a-z]+://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _strings(op, arg) -> set[str] | None:
    """All strings an expression item can match, in lower case, or None if too many."""
    if op is code.LITERAL:
        return {chr(arg).lower()}
    if op is code.IN and all(o is code.LITERAL for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if op is code.SUBPATTERN:
        return _sequence_strings(arg[3])
    if op is code.BRANCH:
        found = [_sequence_strings(x) for x in arg[1]]
        return None if None in found else set().union(*found)
    if op in (code.MAX_REPEAT, code.MIN_REPEAT) and tuple(arg[:2]) == (0, 1):
        once = _sequence_strings(arg[2])
        return None if once is None else once | {""}
    return None


def _sequence_strings(items) -> set[str] | None:
    out = {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more is None or len(out) * len(more) > ALTERNATIVES:
            return None
        out = {a + b for a in out for b in more}
    return out


def _any_of(strings: Iterable[str]) -> list[frozenset[str]]:
    """Alternative trigram sets, one of which every match contains; an empty list asks for nothing."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Conditions that each text with a match of ``pattern`` meets, in lower case.

    Each condition lists sets of trigrams; it is met if the text has all trigrams of one set.
    """
    def conditions(items) -> list[list[frozenset[str]]]:
        out, run = [], {""}
        for op, arg in items:
            more = _strings(op, arg)
            if more is not None and len(run) * len(more) <= ALTERNATIVES:
                run = {a + b for a in run for b in more}
                continue
            out.append(_any_of(run))
            run = more or {""}
            if more is None and op is code.SUBPATTERN:
                out += conditions(arg[3])
            elif more is None and op in (code.MAX_REPEAT, code.MIN_REPEAT) and arg[0] > 0:
                out += conditions(arg[2])
        return out + [_any_of(run)]

    return [c for c in conditions(regex_parser.parse(pattern)) if c]


@lru_cache(maxsize=4)
def _prepared(rules: tuple[Rule, ...]):
    queries = [trigram_query(r.pattern) for r in rules]
    grams = sorted({g for q in queries for c in q for s in c for g in s})
    number = np.zeros(1 << 24, np.uint8 if len(grams) < 255 else np.uint16)
    for i, g in enumerate(grams):
        if (data := g.encode()).__len__() == 3:
            number[int.from_bytes(data, "big")] = i + 1
    return [re.compile(r.pattern, re.ASCII) for r in rules], queries, grams, number


def candidates(texts: pa.Array, rules: tuple[Rule, ...]) -> list[np.ndarray]:
    """Row numbers, per rule, of the texts that meet its trigram query."""
    _, queries, grams, number = _prepared(rules)
    data, offsets = joined_bytes(texts)
    upper = (data >= 65) & (data <= 90)
    data = (data + upper * np.uint8(32)).astype(np.uint32)
    found = number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] if len(data) > 2 else np.zeros(0, np.uint8)
    at = np.flatnonzero(found)
    row = np.searchsorted(offsets, at, "right") - 1
    whole = at + 3 <= offsets[row + 1]
    pairs = np.unique(found[at][whole].astype(np.int64) * len(texts) + row[whole])
    postings = {g: pairs[slice(*np.searchsorted(pairs, [i * len(texts), (i + 1) * len(texts)]))] - i * len(texts)
                for i, g in enumerate(grams, 1)}
    out = []
    for query in queries:
        rows = np.arange(len(texts))
        for condition in query:
            met = [np.zeros(0, np.int64)]
            for needed in condition:
                both = rows
                for g in needed:
                    both = np.intersect1d(both, postings[g], assume_unique=True)
                met.append(both)
            rows = np.unique(np.concatenate(met))
        out.append(rows)
    return out


def _found(texts: pa.Array, rules: tuple[Rule, ...]) -> pa.ListArray:
    """The secrets of each text, as ``secret_spans`` describes them."""
    patterns = _prepared(rules)[0]
    spans: list[tuple[int, int, int, int]] = []
    for base in range(0, len(texts), BLOCK_ROWS):
        block = texts.slice(base, BLOCK_ROWS)
        for k, rows in enumerate(candidates(block, rules)):
            rule, search = rules[k], patterns[k].finditer
            for i, text in zip(rows.tolist(), block.take(pa.array(rows)).to_pylist()):
                spans += [(base + i, m.start(), k, m.end()) for m in search(text or "")
                          if m.end(rule.group) - m.start(rule.group) >= rule.least]
    row, start, kind, end = np.array(sorted(spans), np.int64).reshape(-1, 4).T
    kinds = pa.array([r.kind for r in rules]).take(pa.array(kind))
    values = pa.StructArray.from_arrays([kinds, pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), values)


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        if not found.is_valid or not len(found):
            out.append(text.as_py())
            continue
        text, parts, done = text.as_py(), [], 0
        for span in found.as_py():
            if span["start"] >= done:
                parts += [text[done:span["start"]], "[secret]"]
            done = max(done, span["end"])
        out.append("".join([*parts, text[done:]]))
    return pa.array(out, pa.string())


def secret_spans(rules: tuple[Rule, ...] = RULES):
    """UDF from a text to its secrets, ordered by start and then by rule.

    Matches of one rule are leftmost and do not overlap; matches with a value shorter than the rule's
    least length are dropped. Offsets count code points and ends are exclusive. Spans of different rules may overlap. A null text has none.
    """
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return _found(texts, rules)

    return find


@F.arrow_udf(StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with each stretch covered by spans replaced by ``[secret]``; others, null too, are unchanged."""
    return _masked(texts, spans)


def without_secrets(rules: tuple[Rule, ...] = RULES):
    """UDF from a text to the text with its secrets ``masked``: found and replaced in one step, by one Python worker a task."""
    @F.arrow_udf(StringType())
    def mask(texts: pa.Array) -> pa.Array:
        return _masked(texts, _found(texts, rules))

    return mask


def with_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, the spans found in each text, to ``docs`` (replacing a column of that name)."""
    return docs.withColumn("secrets", secret_spans(rules)(F.col(text_col)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda s: s.kind.isin(kinds))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every text in ``documents``: counts of the base kinds, and all spans as text."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    base = _of_kinds([r.kind for r in BASE_RULES])
    counts = [F.size(_of_kinds([r.kind])).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return with_secrets(docs).select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                                     _listed(F.col("secrets")).alias("spans"))
