"""Pack tokenised documents into training sequences of one length.

Harmonic packing puts lengths into classes by the capacity's reciprocals: class k holds
lengths of which k fill a sequence, so a sequence is closed by counting and never searched
for.  Documents are cut to lengths that fit such a class almost exactly, longest first.
Every task packs its own documents.  The pieces of sequences that are still open at its
end are laid end to end; what then remains below one sequence is cut to powers of two,
which trainers batch by length and do not pad.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.encoding import Encoder

CAPACITY = 1024
#: Tokens of a full sequence that may stay empty; more classes then fit and documents are cut less often.
WASTE = 4
#: Marks the end of a document.
END = 0
VOCABULARY = "byte_bpe_50k"
#: A task hands over its packed pieces whenever they hold so many tokens.
HANDED = 4 << 20
SPACE = 1 << 32


def document_ids(encoder: Encoder, text: str) -> np.ndarray:
    """Token ids of the text and the end mark."""
    return np.concatenate([np.array(p, "<u4") for p in [*encoder.parts(text), [END]]])


def class_lengths(capacity: int, waste: int) -> list[int]:
    """Lengths of which a whole number fills a sequence up to ``waste`` tokens, longest first."""
    return [n for n in range(capacity, 0, -1) if capacity % n <= waste]


def powers_of_two(n: int) -> list[int]:
    """Powers of two that add up to ``n``, greatest first."""
    return [1 << i for i in reversed(range(n.bit_length())) if n >> i & 1]


class Packer:
    """Sequences of one task.  ``closed`` holds the pieces (doc_id, start, ids, tokens of the document, sequence, offset)."""

    def __init__(self, capacity: int, waste: int):
        self.capacity, self.lengths = capacity, class_lengths(capacity, waste)
        self.open: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []
        self.sequences = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        at, classes = 0, iter(self.lengths)
        length = next(classes)
        while at < len(ids):
            while length > len(ids) - at:
                length = next(classes)
            count = self.capacity // length
            held = self.open.setdefault(count, [])
            held.append((doc_id, at, ids[at : at + length], len(ids)))
            at += length
            if len(held) == count:
                self.close(self.open.pop(count))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.closed.append((*piece, self.sequences, offset))
            offset += len(piece[2])
        self.sequences += 1

    def finish(self) -> None:
        """Fill sequences with what is still open, cutting at their ends."""
        rest = [piece for held in self.open.values() for piece in held]
        total = sum(len(piece[2]) for piece in rest)
        rooms = [self.capacity] * (total // self.capacity) + powers_of_two(total % self.capacity)
        pieces, rest = iter(rest), None
        for room in rooms:
            filled = []
            while room:
                doc_id, start, ids, tokens = rest or next(pieces)
                filled.append((doc_id, start, ids[:room], tokens))
                rest = (doc_id, start + room, ids[room:], tokens) if len(ids) > room else None
                room -= len(filled[-1][2])
            self.close(filled)
        self.open.clear()


def pack_documents(
    docs: DataFrame, folder: str, vocabulary: str = VOCABULARY, capacity: int = CAPACITY, waste: int = WASTE
) -> DataFrame:
    """Every piece of every document (doc_id, text) and its place in a sequence of at most ``capacity`` tokens.

    Columns: doc_id, start (tokens of the document before it), ids (little-endian 32-bit), doc_tokens, sequence_id, offset.
    Null and empty texts consist of the end token only; repeated rows are packed each; other columns are ignored.  Rows must
    come in an order that a repeated task meets again, as from a stored table, because it numbers the sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(folder, vocabulary), Packer(capacity, waste)
        first = TaskContext.get().partitionId() * SPACE

        def handed() -> pa.RecordBatch:
            doc_ids, starts, ids, tokens, sequences, offsets = zip(*packer.closed)
            packer.closed = []
            numbers = [pa.array(c, pa.int64()) for c in (doc_ids, starts, tokens, [first + s for s in sequences], offsets)]
            numbers.insert(2, pa.array([i.tobytes() for i in ids], pa.binary()))
            return pa.RecordBatch.from_arrays(numbers, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = document_ids(encoder, text.as_py() or "")
                packer.add(doc_id, ids)
                size += len(ids)
                if size >= HANDED and packer.closed:
                    yield handed()
                    size = 0
        packer.finish()
        if packer.closed:
            yield handed()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table packed: length and checksum of every piece instead of its ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
