"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1/(k+1) of a sequence and no longer than 1/k is in size class k, and a sequence
of that class holds exactly k pieces (Lee and Lee, "A simple on-line bin-packing algorithm", 1985).
Each task keeps one open sequence per class, so tasks pack independently without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import iter_rows, to_batch
from footfall.llm.bpe import TOKEN_ID, Vocabulary, encode_batches, select_id_and_text
from footfall.llm.frames import Batches, map_batches

PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)

_PIECES_PER_BATCH = 2048


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


@dataclass(frozen=True)
class HarmonicPacker:
    """Splits documents into pieces and packs them into sequences.

    ``capacity`` is the sequence length. Pieces in size class ``classes`` or above are too small to
    need their own class and are concatenated. A document adds at most ``max_padding`` times its own
    length in padding, plus under one token per piece; a larger value means fewer splits.
    """

    capacity: int = 1024
    classes: int = 16
    max_padding: float = 0.02

    def sequences(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack a stream of whole documents. Only the last sequence is left unfilled."""
        open_by_class: dict[int, list[Piece]] = defaultdict(list)
        mixed_sequence: list[Piece] = []
        for document in documents:
            for piece in self._cut(document):
                size_class = self.capacity // len(piece.ids)
                if size_class >= self.classes:
                    yield from self._lay_end_to_end(mixed_sequence, piece)
                    continue
                open_by_class[size_class].append(piece)
                if len(open_by_class[size_class]) == size_class:
                    yield open_by_class.pop(size_class)
        for partial_sequence in open_by_class.values():
            for piece in partial_sequence:
                yield from self._lay_end_to_end(mixed_sequence, piece)
        if mixed_sequence:
            yield mixed_sequence

    def _cut(self, remainder: Piece) -> Iterator[Piece]:
        """Split off slot-sized pieces until the remainder is small or within the padding budget."""
        while True:
            size_class = self.capacity // len(remainder.ids)
            padding = (
                self.capacity // size_class - len(remainder.ids)
                if size_class
                else float("inf")
            )
            if (
                size_class >= self.classes
                or padding <= self.max_padding * remainder.doc_tokens
            ):
                yield remainder
                return
            piece, remainder = remainder.split(self.capacity // (size_class + 1))
            yield piece

    def _lay_end_to_end(
        self, sequence: list[Piece], piece: Piece
    ) -> Iterator[list[Piece]]:
        """Append ``piece`` to ``sequence`` and yield it if full; overflow starts the next one."""
        free_space = self.capacity - sum(len(packed.ids) for packed in sequence)
        if len(piece.ids) >= free_space:
            head, piece = piece.split(free_space)
            yield [*sequence, head]
            sequence.clear()
        if len(piece.ids):
            sequence.append(piece)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and assign every token to one sequence.

    Returns one ``PIECE_SCHEMA`` row per piece. Offsets within a sequence have no gaps. A sequence
    id combines the partition id and a per-partition index, so a retried task produces the same ids.
    A null or empty text becomes the single token ``end_id``. Each row is packed as a separate
    document, even if it is a duplicate or has a null id; other columns are ignored.
    """

    def pack_partition(batches: Batches) -> Batches:
        documents = _iter_documents(encode_batches(batches, vocabulary), end_id)
        rows = _iter_piece_rows(
            packer.sequences(documents), TaskContext.get().partitionId() << 32
        )
        while chunk := list(islice(rows, _PIECES_PER_BATCH)):
            yield to_batch(chunk, PIECE_SCHEMA)

    return map_batches(select_id_and_text(docs), pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``length``, ``offsets`` and padded ``token_ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_ids"
        ),
    )
    pad_token = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    padded = F.rpad("token_ids", capacity * TOKEN_ID.itemsize, pad_token)
    is_power_of_two = F.bit_count("length") == 1
    return sequences.withColumn(
        "token_ids", F.when(is_power_of_two, F.col("token_ids")).otherwise(padded)
    )


def _iter_documents(encoded_batches: Batches, end_id: int) -> Iterator[Piece]:
    end_token = np.array(end_id, TOKEN_ID).tobytes()
    for doc_id, token_ids in iter_rows(encoded_batches):
        ids = np.frombuffer(token_ids + end_token, TOKEN_ID)
        yield Piece(doc_id, len(ids), 0, ids)


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            yield doc_id, doc_tokens, start, len(
                ids
            ), sequence_id, offset, ids.tobytes()
            offset += len(ids)
