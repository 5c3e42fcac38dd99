r"""Pre-tokenization: split texts into the pieces within which byte-level BPE applies merges.

A vectorized equivalent of this regex, run on a million bytes at a time with no per-piece objects::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

# English contraction suffixes, which form one piece with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Maps each character class to a representative character.
CLASSES = {r"\p{L}": "a", r"\p{N}": "0", r"\s": " ", r"[^\s\p{L}\p{N}]": "."}

_SPACE, _APOSTROPHE = b" '"


def find_piece_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the piece boundaries of the UTF-8 texts in ``data``. A special token is one piece."""
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[special_spans.ravel()] = True

    classes = _classify_bytes(data)
    starts = hard_boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    _split_trailing_whitespace(starts, data, classes == _SPACE, hard_boundaries)
    _join_contractions(starts, data, hard_boundaries)
    for begin, end in special_spans:
        starts[begin + 1 : end] = False
    return np.flatnonzero(starts)


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
):
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for begin, end in pairwise(offsets.tolist()):
            spans.extend(
                match.span() for match in pattern.finditer(data.data, begin, end)
            )
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the ``CLASSES`` representative of the character it belongs to."""
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = np.union1d(np.arange(256), code_points)
    class_lookup = _classify_characters("".join(map(chr, alphabet)))
    classes = class_lookup.take(data)
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(
        class_lookup[np.searchsorted(alphabet, code_points)], byte_lengths
    )
    return classes


def _classify_characters(characters: str) -> np.ndarray:
    """Classify characters with ``tokenizers``, whose Unicode version differs from Python's."""
    for pattern, representative in CLASSES.items():
        characters = normalizers.Replace(Regex(pattern), representative).normalize_str(
            characters
        )
    return np.frombuffer(characters.encode(), np.uint8)


def _split_trailing_whitespace(starts, data, is_whitespace, hard_boundaries) -> None:
    """Split off the last whitespace before a word: a space joins the word, others form a piece."""
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    is_space = data[run_ends] == _SPACE
    starts[run_ends + 1] = ~is_space
    starts[run_ends[is_space]] = True
    other_whitespace = run_ends[~is_space]
    for _ in range(3):
        other_whitespace -= data[other_whitespace] & 0xC0 == 0x80
    starts[other_whitespace] = True


def _join_contractions(starts, data, hard_boundaries) -> None:
    apostrophes = np.flatnonzero(starts[:-1] & (data == _APOSTROPHE))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
