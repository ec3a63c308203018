"""Packing of tokenised documents into training sequences of several context sizes.

A task packs its own partition in one pass. Long documents fill whole windows of the largest
size. What remains of each document goes to the smallest context size that holds it. Every
window of a size starts with a piece of that size's own and is filled up from shorter
sizes, the last piece being cut to fit. Windows are therefore full, except for the last one
of a partition. Consecutive windows of a size form step groups with equal numbers of tokens.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.vocabularies import byte_encoding, vocabulary_file

END_ID = 1
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, step_group long, ids binary"


class Packer:
    """Packs documents, given one by one, into windows of the context sizes.

    ``sizes`` are powers of two in falling order. ``pool_tokens`` bounds what waits to be packed.
    """

    def __init__(self, sizes: tuple[int, ...], step_tokens: int, pool_tokens: int, first_id: int):
        self.sizes, self.step_tokens, self.pool_tokens, self.first_id = sizes, step_tokens, pool_tokens, first_id
        self.waiting = {size: deque() for size in sizes}
        self.made = dict.fromkeys(sizes, 0)
        self.held, self.sequences = 0, 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        largest = self.sizes[0]
        whole = len(ids) - len(ids) % largest
        for at in range(0, whole, largest):
            self._write(largest, [(doc_id, at, ids[at:at + largest], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:], len(ids)))
        if self.held >= self.pool_tokens:
            self.pack()

    def _wait(self, piece: tuple) -> None:
        size = min(s for s in self.sizes if s >= len(piece[2]) or s == self.sizes[0])
        self.waiting[size].append(piece)
        self.held += len(piece[2])

    def _take(self, sizes: tuple[int, ...], room: int) -> tuple | None:
        """The next waiting piece of the first of ``sizes`` that has any, cut to ``room``."""
        for size in sizes:
            if self.waiting[size]:
                doc_id, start, ids, total = self.waiting[size].popleft()
                self.held -= len(ids)
                if len(ids) > room:
                    self._wait((doc_id, start + room, ids[room:], total))
                return doc_id, start, ids[:room], total
        return None

    def pack(self) -> None:
        """Write full windows while the pieces that wait can fill one."""
        for k, size in enumerate(self.sizes):
            while self.waiting[size] and self.held >= size:
                window, room = [], size
                while room:
                    # gaps that a shorter size's longest piece fits into take it whole
                    shorter = [s for s in self.sizes[k + 1:] if s <= room] + [s for s in self.sizes[:k:-1] if s > room]
                    order = ([size] if room == size else []) + shorter + [size] + list(self.sizes[:k])
                    piece = self._take(tuple(order), room)
                    window.append(piece)
                    room -= len(piece[2])
                self._write(size, window)

    def finish(self) -> None:
        """Write everything that waits; only the last window is left short."""
        self.pack()
        while self.held:
            size = next((s for s in self.sizes if s <= self.held), self.held)
            window, room = [], size
            while room:
                piece = self._take(self.sizes, room)
                window.append(piece)
                room -= len(piece[2])
            self._write(min(s for s in self.sizes if s >= size), window)

    def _write(self, size: int, window: list[tuple]) -> None:
        group = self.made[size] * size // self.step_tokens * len(self.sizes) + self.sizes.index(size)
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids), total, self.first_id + self.sequences, offset, size,
                              self.first_id + group, ids.tobytes()))
            offset += len(ids)
        self.made[size] += 1
        self.sequences += 1


def pack_documents(docs: DataFrame, sizes: tuple[int, ...] = (2048, 1024, 512, 256), step_tokens: int = 1 << 19,
                   vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` and pack all tokens into sequences; one row per piece of a document.

    Columns: ``doc_id``; ``start``, the tokens of the document before the piece; ``length``;
    ``doc_tokens``, with the end token that closes each document; ``sequence_id``; ``offset``
    in the sequence; ``context``, the sequence's size; ``step_group``; ``ids``, 32-bit little-endian.

    ``vocabulary`` is a byte-level BPE tokenizer file (by default the 50,000-entry one in
    ``TOKENIZER_DIR``). A null or empty text gives the end token alone. Null and repeated ids are packed
    like others. Texts of any length are packed whole. Ids of sequences and groups are unique
    across partitions. An empty table gives an empty result.
    """
    if list(sizes) != sorted({1 << s.bit_length() - 1 for s in sizes}, reverse=True) or step_tokens % sizes[0]:
        raise ValueError("sizes must be falling powers of two, and step_tokens a multiple of the largest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(vocabulary or vocabulary_file())
        end = np.array([END_ID], "<u4")
        packer = Packer(sizes, step_tokens, 256 * sizes[0], TaskContext.get().partitionId() << 36)

        def written() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], PIECE_NAMES).cast(PIECE_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                packer.add(doc_id, np.concatenate([ids, end], dtype="<u4", casting="unsafe"))
                if len(packer.rows) >= 4096:
                    yield written()
        packer.finish()
        if packer.rows:
            yield written()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PIECE)


PIECE_SCHEMA = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]])
                          for c in PIECE.split(", ")])
PIECE_NAMES = PIECE_SCHEMA.names


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of up to 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "context", "step_group")
