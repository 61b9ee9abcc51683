"""Pure-Python reference implementations of the corpus operators, favoring clarity over speed."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

Texts = Mapping[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def core_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda s: all(float(octet) <= 255 for octet in s.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19
            and is_luhn_valid(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def without_common_lines(
    texts: Texts, min_chars: int = 40, min_docs: int = 5
) -> dict[int, str]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_docs
            or doc_id == max(doc_ids)
        )

    return {
        doc_id: "\n".join(
            line for line in (text or "").split("\n") if should_keep(line, doc_id)
        )
        for doc_id, text in texts.items()
    }


def find_benchmark_hits(
    texts: Texts, items: Iterable[tuple[object, str | None]], window: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, matched word count and sorted matching item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - window + 1)):
                item_ids_by_ngram[words[start : start + window]].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    hits_by_doc = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[words[start : start + size]]
        hits_by_doc[doc_id] = len(words), len(hit_positions), sorted(item_ids)
    return hits_by_doc


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(
    texts: Texts, shingle_size: int, threshold_percent: int = 80
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component ID, comparing all pairs sharing a shingle."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    doc_ids_by_shingle, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        overlap_counts = Counter()
        for shingle in doc_shingles:
            overlap_counts.update(doc_ids_by_shingle[shingle])
            doc_ids_by_shingle[shingle].append(doc_id)
        for other_id, n in overlap_counts.items():
            if 100 * n >= threshold_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n
            ):
                edges.append((doc_id, other_id))
    return {
        i: (len(shingle_sets[i]), root)
        for i, root in find_connected_components(shingle_sets, edges).items()
    }


def top_k(
    vectors: Mapping[int, list[int]], query_ids: Iterable[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(map(math.prod, zip(vectors[query_id], v)))
            for i, v in vectors.items()
        }
        neighbor_ids = sorted(
            scores.keys() - {query_id}, key=lambda i: (-scores[i], i)
        )[:k]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(neighbor_ids, 1)
        ]
    return sorted(results)
