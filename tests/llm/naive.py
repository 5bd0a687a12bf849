"""Brute-force reference implementations of the operators. They share no code with the library."""

import base64
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BASE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def load_tiktoken_encoding(path, pattern=SPLIT_PATTERN):
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    labels = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def jaccard_groups(docs, shingle_size, threshold):
    """Map each id to its shingle count and component, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        >= Fraction(str(threshold))
    ]
    return {
        doc_id: (len(shingles[doc_id]), group)
        for doc_id, group in connected_components(shingles, edges).items()
    }


def benchmark_matches(texts, items, ngram_size=10):
    """Return each text's word count, matched word positions and matched benchmark item ids."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    results = []
    for words in map(tokenize, texts):
        positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        results.append(
            (len(words), sorted(positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def cosine_groups(vectors, threshold=0.9):
    """Map each id to its neighbor count and component, using all-pairs cosine similarity."""
    vectors_by_dim = defaultdict(dict)
    for vec_id, values in vectors:
        vector = np.array(values or [], float)
        if np.isfinite(vector).all() and vector.any():
            vectors_by_dim[len(vector)][vec_id] = vector / np.linalg.norm(vector)
    degrees, edges = defaultdict(int), []
    for unit_vectors in vectors_by_dim.values():
        ids = list(unit_vectors)
        matrix = np.array(list(unit_vectors.values()))
        for a, b in np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1)):
            edges.append((ids[a], ids[b]))
            degrees[ids[a]] += 1
            degrees[ids[b]] += 1
    groups = connected_components([vec_id for vec_id, _ in vectors], edges)
    return {vec_id: (degrees[vec_id], group) for vec_id, group in groups.items()}


def base_spans(text):
    """Return (kind, start, end) spans for all fixed-format PII in the text."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "ip":
            return all(
                len(part.lstrip("0")) < 4 and int(part) <= 255
                for part in value.split(".")
            )
        if kind == "card":
            checksum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and checksum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def common_subsequence_length(a, b):
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for j, b_item in enumerate(b):
            row.append(
                prev_row[j] + 1 if a_item == b_item else max(prev_row[j + 1], row[-1])
            )
    return row[-1]
