"""Tests that sequence packing includes every token exactly once, with little padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from footfall.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support.rows import make_df, collect_dicts, values


def pack_sequences(lengths, **packer_options) -> list[list[Piece]]:
    documents = (
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return list(HarmonicPacker(**packer_options).sequences(documents))


def piece_lengths(sequences) -> list[list[int]]:
    return [[len(piece.ids) for piece in sequence] for sequence in sequences]


def test_size_class_k_packs_k_pieces_per_sequence():
    sequences = pack_sequences([7, 4, 5, 4, 6, 4, 12], capacity=12, max_padding=1)
    assert piece_lengths(sequences) == [[7], [5, 6], [4, 4, 4], [12]]


def test_splits_poorly_fitting_pieces_and_concatenates_open_bins():
    assert piece_lengths(pack_sequences([19, 4, 4], capacity=12, classes=4)) == [
        [12],
        [1, 6, 4, 1],
        [3],
    ]


@pytest.mark.parametrize("longest", [3, 200, 700, 5000])
def test_packs_each_token_once_with_bounded_padding(longest):
    lengths = random.Random(longest).choices(range(1, longest), k=2000)
    sequences = pack_sequences(lengths)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        (piece for sequence in sequences for piece in sequence),
        key=lambda piece: piece[:3],
    ):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += piece.ids.tolist()
    assert list(tokens_by_doc.values()) == [list(range(length)) for length in lengths]

    padding = [1024 - sum(sizes) for sizes in piece_lengths(sequences)]
    assert min(padding) >= 0
    assert sum(padding[:-1]) <= 0.02 * sum(lengths) + sum(map(len, sequences))


def test_packs_edge_case_rows_without_gaps_or_shuffle(
    spark, vocabulary, ids_of, capsys
):
    pieces = collect_dicts(
        pack_documents(make_edge_case_documents(spark), vocabulary, end_id=0)
    )
    packed_tokens = Counter()
    spans_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids = np.frombuffer(piece["token_ids"], "<u4").tolist()
        doc_key = piece["doc_id"], piece["doc_tokens"]
        packed_tokens.update(
            (*doc_key, *token) for token in enumerate(ids, piece["start"])
        )
        spans_by_sequence[piece["sequence_id"]].append(
            (piece["offset"], piece["length"])
        )

    tokenized = [(doc_id, [*ids_of(text), 0]) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*spans)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024

    pack_documents(
        make_df(spark, [], "doc_id long, text string"), vocabulary, 0
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary, end_id=0).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    pieces = [
        (1, 2, 1, to_bytes(7)),
        (1, 0, 2, to_bytes(5, 6)),
        (2, 0, 2, to_bytes(8, 9)),
    ]
    pieces_df = make_df(
        spark, pieces, "sequence_id long, offset long, length long, token_ids binary"
    )
    assert values(assemble_sequences(pieces_df, capacity=6, pad_id=1)) == [
        (1, 3, [0, 2], to_bytes(5, 6, 7, 1, 1, 1)),
        (2, 2, [0], to_bytes(8, 9)),
    ]
