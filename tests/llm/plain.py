"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

CHECKED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def maximal_runs(mask):
    edges = [
        index
        for index, pair in enumerate(itertools.pairwise([False, *mask, False]))
        if pair[0] != pair[1]
    ]
    return list(zip(edges[0::2], edges[1::2], strict=True))


def find_duplicate_substrings(docs, width):
    """Return the spans to remove and the remaining bytes for each ``(doc_id, text)``."""
    ranked = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_ranks = {}
    for rank, content in sorted(ranked):
        for start in range(len(content) - width + 1):
            min_ranks.setdefault(content[start : start + width], rank)
    results = []
    for rank, content in ranked:
        mask = [False] * len(content)
        for start in range(len(content) - width + 1):
            if min_ranks[content[start : start + width]] < rank:
                mask[start : start + width] = [True] * width
        results.append(
            (
                maximal_runs(mask),
                bytes(
                    byte
                    for byte, is_dup in zip(content, mask, strict=True)
                    if not is_dup
                ),
            )
        )
    return results


def find_repeated_passages(texts, width):
    """Return the word count, the spans to remove and the remaining words for each text."""
    counts = Counter(
        " ".join(window) for text in texts for window in windows(words(text), width)
    )
    results = []
    for tokens in map(words, texts):
        mask = [False] * len(tokens)
        for start, window in enumerate(windows(tokens, width)):
            if counts[" ".join(window)] > 1:
                mask[start : start + width] = [True] * width
        deduplicated = " ".join(
            word for word, is_dup in zip(tokens, mask, strict=True) if not is_dup
        )
        results.append((len(tokens), maximal_runs(mask), deduplicated))
    return results


def near_duplicate_classes(texts, threshold=0.8, width=5, idf_floor=0.5):
    """Map each distinct text to the set of texts in its near-duplicate cluster.

    Every pair of texts that shares a shingle is compared by weighted Jaccard similarity.
    """
    texts = sorted({text or "" for text in texts})
    tokenized = [words(text.lower()) for text in texts]
    counts = [
        Counter(windows(tokens, min(width, len(tokens))) if tokens else [])
        for tokens in tokenized
    ]
    postings = defaultdict(list)
    for text_id, shingles in enumerate(counts):
        for shingle in shingles:
            postings[shingle].append(text_id)

    def idf(shingle):
        return idf_floor + (1 - idf_floor) * (
            1 - math.log(len(postings[shingle])) / math.log(max(len(texts), 2))
        )

    vectors = [
        {shingle: count * idf(shingle) for shingle, count in shingles.items()}
        for shingles in counts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    clusters = {text: {text} for text in texts}
    for a, b in {
        pair
        for group in set(map(tuple, postings.values()))
        for pair in itertools.combinations(group, 2)
    }:
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b]
        )
        if overlap >= threshold * (totals[a] + totals[b] - overlap):
            merged = clusters[texts[a]] | clusters[texts[b]]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def common_subsequence_length(first, second):
    row = [0] * (len(second) + 1)
    for element in first:
        prev_row, row = row, [0]
        for index, other in enumerate(second):
            row.append(
                prev_row[index] + 1
                if element == other
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]


def valid_spans(text):
    """Return ``(kind, start, end)`` for each PII match that passes validation for its kind."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            checksum = sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in CHECKED_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + k
        for start, trigram in enumerate(windows(tokens, 3))
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def mix_targets(sizes, weights, max_epochs=3):
    """Allocate the total word count by weight, repeatedly capping sources at ``max_epochs`` and reallocating the rest."""
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()),
            sum(weights[source] for source in uncapped),
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return targets
