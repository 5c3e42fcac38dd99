"""Brute-force reference implementations that compute each operator's expected output."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def remove_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        ranges = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = ranges, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
    return results


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component (Jaccard similarity >= 0.75)."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in overlaps.items():
        is_similar = 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        if is_similar and groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


def find_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid PII match."""
    spans = [
        (kind, *match.span())
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = sorted((words[i : i + 3], i) for i in range(len(words) - 2))
    trigram_groups = (
        list(group) for _, group in groupby(trigrams, key=lambda trigram: trigram[0])
    )
    repeated_positions = {
        i + offset
        for group in trigram_groups
        if group[1:]
        for _, i in group
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
    )
