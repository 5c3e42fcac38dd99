"""Byte-level BPE encoding and decoding with an index of pair occurrences.

Each task processes its partition in blocks and concatenates a block's distinct pieces (pre-tokens).
Every mergeable pair is indexed with all of its positions. Merges are applied in ascending rank
order, vectorized over positions, and only the pairs adjacent to a merge are reindexed.

Token ids are stored as binary values of little-endian uint32, the layout trainers memory-map.
"""

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_column,
    iter_byte_slices,
    iter_values,
    flatten_bytes,
    find_run_starts,
)
from footfall.llm.frames import Batches, map_batches, coerce_text
from footfall.llm.pretokenizer import find_piece_offsets

TOKEN_ID = np.dtype("<u4")

# Bytes of text per pair index. This bounds task memory and does not affect the token ids.
BLOCK_BYTES = 16 * 2**20

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

ENCODED_SCHEMA = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary())])
DECODED_SCHEMA = ENCODED_SCHEMA.append(pa.field("text", pa.string()))

_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables: the bytes of each token id and (left, right, merged) ids by rank."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a plain byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

        vocab = config["model"]["vocab"]
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in specials.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            merges=np.array(merges, np.int32).reshape(-1, 3),
            specials=specials,
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("ignore_merges"),
    ]
    for token in config["added_tokens"]:
        options += [token["single_word"], token["lstrip"], token["rstrip"]]
    signature = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return signature == ("BPE", "ByteLevel", True) and not any(options)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per full ``text``, matching the ``tokenizers`` library.

    Special tokens in the text map to their ids, and none are added. Null or empty text yields no
    tokens. Rows are encoded independently, so null and duplicate document ids pass through. Other
    columns are ignored.
    """
    return map_batches(
        select_id_and_text(docs),
        lambda batches: encode_batches(batches, vocabulary, block_bytes),
        ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens.

    Null decodes to an empty string and unknown ids are skipped. Invalid UTF-8, such as at the edge
    of a truncated sequence, is replaced with U+FFFD.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, "token_ids"):
            data, offsets = flatten_bytes(batch["token_ids"])
            ids = data.view(TOKEN_ID)
            valid_ids = pa.array(ids, mask=ids >= len(vocabulary.spellings))
            token_bytes, token_offsets = flatten_bytes(
                vocabulary.spellings.take(valid_ids)
            )
            text_bytes = to_binary_column(
                token_bytes, token_offsets[offsets // TOKEN_ID.itemsize]
            )
            texts = [
                value.decode(errors="replace") for value in iter_values(text_bytes)
            ]
            yield pa.record_batch([*batch.columns, texts], schema=DECODED_SCHEMA)

    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), "token_ids"),
        decode_batches,
        DECODED_SCHEMA,
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that ``encode_batches`` expects."""
    return docs.select(F.col("doc_id").cast("long"), coerce_text().alias("text"))


def encode_batches(
    batches: Batches, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Encode a partition's ``doc_id`` and ``text`` batches into ``ENCODED_SCHEMA`` batches."""
    block, size = [], 0
    for batch in _slice_batches(batches, "text"):
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield from _encode_block(block, vocabulary)
            block, size = [], 0
    if block:
        yield from _encode_block(block, vocabulary)


def _slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_byte_slices(batch[column])
    )


def _encode_block(block: list[pa.RecordBatch], vocabulary: Vocabulary) -> Batches:
    pieces, doc_offsets_by_batch = [], []
    for batch in block:
        data, offsets = flatten_bytes(batch["text"])
        piece_offsets = find_piece_offsets(data, offsets, vocabulary.specials)
        # Append an empty piece to each batch, since Arrow would skip a batch with no pieces.
        pieces.append(to_binary_column(data, np.append(piece_offsets, len(data))))
        doc_offsets_by_batch.append(np.searchsorted(piece_offsets, offsets))

    dict_chunks = pa.chunked_array(pieces).dictionary_encode().chunks
    piece_token_ids = _merge_pieces(dict_chunks[-1].dictionary, vocabulary)
    for batch, chunk, doc_offsets in zip(
        block, dict_chunks, doc_offsets_by_batch, strict=True
    ):
        data, offsets = flatten_bytes(piece_token_ids.take(chunk.indices))
        token_ids = to_binary_column(data, offsets[doc_offsets])
        yield pa.record_batch([batch["doc_id"], token_ids], schema=ENCODED_SCHEMA)


class _PairIndex:
    """Positions of mergeable pairs, indexed by merge rank. Entries may be stale when popped."""

    def __init__(self, merges: np.ndarray):
        keys = self._key(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        keys = self._key(left, right)
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[key_indices] == keys
        entries = self._ranks[key_indices[is_mergeable]] << 32 | positions[is_mergeable]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its positions until the index is empty."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


def _merge_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each piece. Tokens form linked lists ending at a shared sentinel."""
    data, offsets = flatten_bytes(pieces)
    end = len(data)
    tokens = np.append(vocabulary.byte_ids[data], np.int32(_NO_TOKEN))
    for token_bytes, token_id in vocabulary.specials.items():
        if (piece_index := pc.index(pieces, token_bytes).as_py()) >= 0:
            tokens[offsets[piece_index] : offsets[piece_index + 1]] = _NO_TOKEN
            tokens[offsets[piece_index]] = token_id
    positions = np.arange(end + 1, dtype=np.int32)
    next_pos, prev_pos = positions + 1, positions - 1
    next_pos[offsets - 1] = prev_pos[offsets] = end

    index = _PairIndex(vocabulary.merges)
    for chunk in np.array_split(positions, 1 + end // 2**18):
        index.add(chunk, tokens[chunk], tokens[next_pos[chunk]])
    for rank, matches in index.drain():
        left, right, merged = vocabulary.merges[rank].tolist()
        matches = matches[
            (tokens[matches] == left) & (tokens[next_pos[matches]] == right)
        ]
        if not len(matches):
            continue
        if left == right:
            matches = _drop_overlapping_pairs(np.unique(matches), next_pos)
        right_pos = next_pos[matches]
        tokens[matches], tokens[right_pos] = merged, _NO_TOKEN
        next_pos[matches] = next_pos[right_pos]
        prev_pos[next_pos[matches]] = matches
        changed = np.concatenate([prev_pos[matches], matches])
        index.add(changed, tokens[changed], tokens[next_pos[changed]])

    remaining = np.flatnonzero(tokens != _NO_TOKEN)
    bounds = np.searchsorted(remaining, offsets) * TOKEN_ID.itemsize
    return to_binary_column(tokens[remaining].astype(TOKEN_ID), bounds).cast(
        pa.large_binary()
    )


def _drop_overlapping_pairs(matches: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, starting from the left."""
    indices = np.arange(len(matches))
    overlaps_previous = np.append(False, next_pos[matches[:-1]] == matches[1:])
    run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    return matches[(indices - run_start) % 2 == 0]
