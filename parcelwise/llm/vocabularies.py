"""Byte-level BPE vocabularies, read from tokenizer files."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

BYTE_BPE = "byte_bpe_50k.json"
#: How byte-level BPE files split a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_file(name: str = BYTE_BPE) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names, on whichever machine this runs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for single bytes in byte-level BPE files.

    Printable Latin-1 bytes stand for themselves; the others take the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE tokenizer file.

    It gives the same ids as the tokenizer itself, several times faster. That needs
    ids in merge order, which is checked.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, added = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
