"""Random segmentations of texts into subword pieces, and lossless decoding.

A text is cut before each run of spaces; no piece reaches over such a cut. For every
distinct part a forward pass sums the weights of all its segmentations, and a backward pass draws one in
proportion to its weight. Draws depend only on a seed, the row's key and the place in the
text, so a row gets the same pieces wherever and whenever it is processed.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.blocks import text_blocks
from parcelwise.llm.vocabularies import vocabulary_file

PIECE_BPE = "piece_bpe_32k.model"
PARTS = re.compile(r" *[^ ]+| +")
BLOCK_BYTES = 3 << 20
BREAK = "\0"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit counters into hash values."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PieceLattice:
    """All segmentations of text parts over a piece vocabulary, ready for sampling.

    A piece weighs the inverse of its rank in the vocabulary to the power of ``sharpness``. Characters
    outside the vocabulary are spelled in byte pieces.
    """

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.data, self.bytes, self.pieces, sizes, weights = [], {}, {}, [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            text, plain = "", b""
            if model.is_byte(i):
                plain = bytes([int(piece[3:5], 16)])
                self.bytes[plain[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or BREAK in piece):
                text = piece.replace("▁", " ")
                plain = text.encode()
                self.pieces[text] = i
            self.data.append(plain)
            sizes.append(len(text))
            weights.append(max(1, len(self.pieces)) ** -sharpness)
        steps, whole = {}, {}  # a tree of letters: from a node by a letter to the next node
        for text, i in self.pieces.items():
            node = 0
            for letter in text:
                node = steps.setdefault(node << 21 | ord(letter), len(steps) + 1)
            whole[node] = i
        self.steps = np.array(sorted(steps))
        self.next = np.array([steps[step] for step in sorted(steps)])
        self.whole = np.array([whole.get(node, -1) for node in range(len(steps) + 1)])
        # the last entries, at index -1, are for characters outside the vocabulary
        self.sizes, self.weights = np.array(sizes + [1]), np.array(weights + [1e-6])

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The place of the last letter, and the piece, wherever a piece occurs in a text."""
        letters = np.frombuffer((text + BREAK).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.arange(len(letters))
        node, places, pieces = np.zeros_like(at), [], []
        while len(at):
            step = node << 21 | letters[at]
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[found] == step
            at, node = at[known], self.next[found[known]]
            piece = self.whole[node]
            places.append(at[piece >= 0])
            pieces.append(piece[piece >= 0])
            at = at + 1
        return np.concatenate(places), np.concatenate(pieces)

    def choices(self, parts: list[str]) -> tuple[np.ndarray, ...]:
        """Forward pass: for each place in each part, the pieces that end there and their running chances.

        These depend on the part alone, so it does not matter what else is in a block. Returns the last node of each
        part, the first choice of each node, then chance, piece and length of each choice.
        """
        joined = BREAK + BREAK.join(parts)  # a part's first node lies at the break before it
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        last = np.cumsum(lengths + 1) - 1
        depth = np.arange(len(joined)) - np.repeat(last - lengths, lengths + 1)
        node, piece = self.matches(joined)
        unknown = depth > 0
        unknown[node[self.sizes[piece] == 1]] = False
        unknown = np.flatnonzero(unknown)
        node, piece = np.append(node, unknown), np.append(piece, np.full(len(unknown), -1))
        longest = self.sizes.max()
        order = np.argsort((depth[node] * len(joined) + node) * longest + longest - self.sizes[piece])
        node, piece = node[order], piece[order]
        size, weight = self.sizes[piece], self.weights[piece]
        row = np.cumsum(np.diff(node, prepend=-1) != 0)
        steps = np.searchsorted(depth[node], np.arange(1, lengths.max() + 2))
        mass, chance = (depth == 0).astype(float), np.zeros(len(node))
        for step, (a, b) in enumerate(zip(steps.tolist(), steps[1:].tolist()), 1):  # all parts at once, place by place
            at, column, line = node[a:b], longest - size[a:b], row[a:b] - row[a]
            running = np.zeros((line[-1] + 1, longest))
            running[line, column] = mass[at - size[a:b]] * weight[a:b]
            running = running.cumsum(axis=1)
            total = running[line, -1]
            chance[a:b] = running[line, column] / total
            mass[at] = total
            faint = at[total < 1e-200]
            if len(faint):  # only the last few places are read again
                mass[faint[:, None] - np.arange(min(step + 1, longest))] *= 1e200
        order = np.argsort(node, kind="stable")
        head = np.searchsorted(node[order], np.arange(len(joined)))
        return last, head, chance[order], piece[order], size[order]

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Draw one segmentation of each text; ``seeds`` has a 64-bit number for each."""
        if not texts:
            return []
        found = [PARTS.findall(" " + text) for text in texts]
        counts = list(map(len, found))
        found = list(chain.from_iterable(found))
        number = {part: i for i, part in enumerate(dict.fromkeys(found))}
        parts = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        last, head, chance, piece, back = self.choices(list(number))
        first = last - np.diff(np.append(np.array([-1]), last)) + 1
        node, stop = last[parts], first[parts]
        size = node - stop
        text = np.repeat(np.arange(len(texts)), counts)
        end = np.cumsum(size)
        before = np.concatenate([[0], np.cumsum(np.bincount(text, size, len(texts)))]).astype(np.int64)
        keys, found, live = [], [], np.arange(len(parts))
        while len(live):
            place = (end[live] - before[text[live]]).astype(np.uint64)
            draw = mixed(seeds[text[live]] + place * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            share = (draw.astype(np.float64) + 0.5) / (1 << 24)
            at = head[node[live]]
            later = np.flatnonzero(chance[at] < share)
            while len(later):
                at[later] += 1
                later = later[chance[at[later]] < share[later]]
            keys.append(end[live].copy())
            found.append(piece[at])
            node[live] -= back[at]
            end[live] -= back[at]
            live = live[node[live] > stop[live]]
        keys, found = np.concatenate(keys or [[]]), np.concatenate(found or [[]]).astype(np.int32)
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        bounds = np.searchsorted(keys, before, "right")
        out = []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            whole = (found[a:b] >= 0).all()
            out.append(found[a:b] if whole else self._spelled(found[a:b], " " + texts[i], keys[a:b] - before[i]))
        return out

    def _spelled(self, ids: np.ndarray, text: str, ends: np.ndarray) -> np.ndarray:
        """Replace each unknown character by its byte pieces."""
        unknown = np.flatnonzero(ids < 0)
        spelled = [text[end - 1].encode() for end in ends[unknown].tolist()]
        repeats = np.ones(len(ids), np.int64)
        repeats[unknown] = list(map(len, spelled))
        out = np.repeat(ids, repeats)
        out[out < 0] = [self.bytes[b] for b in b"".join(spelled)]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=2)
def lattice(path: str, sharpness: float) -> PieceLattice:
    return PieceLattice(path, sharpness)


def with_sampled_pieces(docs: DataFrame, seed: int = 0, sharpness: float = 1.0, model: str | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``sampled`` to ``docs``: ``pieces``, the ids of a random segmentation, and ``lossless``, whether they decode to the text.

    ``model`` is a SentencePiece file with byte pieces (by default the one in ``TOKENIZER_DIR``). A null text has null
    pieces. An empty text has the piece of its opening space. Rows with equal key and text get equal pieces.
    A column named ``sampled`` is replaced.
    """
    @F.arrow_udf("pieces array<int>, lossless boolean")
    def draw(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces = lattice(model or vocabulary_file(PIECE_BPE), sharpness)
        found, same = [], []
        for block in text_blocks(pa.RecordBatch.from_arrays([texts, keys], ["text", "key"]), "text", BLOCK_BYTES):
            rows = block.column("text").to_pylist()
            seeds = mixed(np.asarray(block.column("key")).astype(np.int64).view(np.uint64))
            for text, ids in zip(rows, pieces.sample([t or "" for t in rows], seeds)):
                found.append(None if text is None else ids)
                same.append(text is None or pieces.decode(ids) == text)
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["pieces", "lossless"])

    return docs.withColumn("sampled", draw(F.col(text_col), F.xxhash64(F.lit(seed), F.col(id_col))))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every text in ``documents``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return with_sampled_pieces(docs).select("doc_id", F.size("sampled.pieces").alias("n_pieces"), "sampled.*")
