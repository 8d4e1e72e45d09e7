"""Brute-force reference implementations of the corpus operators, on Python lists of ``(id, text)`` tuples."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WHITESPACE = " \t\n\v\f\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None) -> Counter:
    return Counter(windows(words(text), 5) or [tuple(words(text))])


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def near_duplicate_classes(docs: list[tuple]) -> dict[int, int]:
    bags = [(doc_id, shingles(text)) for doc_id, text in docs if doc_id is not None]
    postings = defaultdict(list)
    for row, (_, bag) in enumerate(bags):
        for shingle in bag:
            postings[shingle].append(row)
    cluster_ids = {doc_id: doc_id for doc_id, _ in bags}
    for left, right in {
        pair
        for rows in set(map(tuple, postings.values()))
        for pair in combinations(rows, 2)
    }:
        low, high = sorted(cluster_ids[bags[row][0]] for row in (left, right))
        if low != high and weighted_jaccard(bags[left][1], bags[right][1]) >= 0.8:
            cluster_ids = {
                doc_id: low if root == high else root
                for doc_id, root in cluster_ids.items()
            }
    return cluster_ids


def without_repeated_lines(docs: list[tuple], width: int = 3) -> list[tuple]:
    """Remove duplicate line sequences and return ``(id, text, removed line count)`` tuples. Ids must be unique."""
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (index, line.strip(WHITESPACE))
            for index, line in enumerate(lines)
            if line.strip(WHITESPACE)
        ]
        for window in windows(non_blank, width):
            content = tuple(line for _, line in window)
            if content in seen:
                removed.update(range(window[0][0], window[-1][0] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, text and deduped_text, len(removed)))
    return result


def without_repeated_passages(docs: list[tuple], width: int) -> list[tuple]:
    """Remove duplicate passages and return ``(id, original word count, removed word count, remaining words)``."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in windows(words(text), width) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    result = []
    for doc_id, text in docs:
        removed = set()
        for start, window in enumerate(windows(words(text), width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(start, start + width))
        remaining_words = [
            word for index, word in enumerate(words(text)) if index not in removed
        ]
        result.append(
            (doc_id, len(remaining_words) + len(removed), len(removed), remaining_words)
        )
    return result


def shaped_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_regex, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(token: str, width: int) -> float:
    distributions = (
        [count / width for count in Counter(window).values()]
        for window in windows(list(token), width)
    )
    return max(
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    )


def local_alignment_score(item: list, passage: list) -> int:
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for j, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def nearest(vectors: dict[int, list[float]], query_id: int, k: int) -> list[int]:
    scores = {
        vec_id: np.dot(vector, vectors[query_id])
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]


def hard_negatives(
    vectors: list[tuple], anchor_ids: list[int], max_pos: int = 5, max_neg: int = 10
) -> list[tuple]:
    """Mine hard negatives from valid ``(id, vector, label)`` rows.

    Returns ``(anchor, positive, rank, negative, positive score, negative score)`` tuples.
    """
    rows = {
        key: ([math.floor(256 * value) for value in vector], label)
        for key, vector, label in vectors
    }
    triplets = []
    for anchor in anchor_ids:
        point, label = rows[anchor]
        scores = {
            key: sum(a * b for a, b in zip(point, other))
            for key, (other, _) in rows.items()
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if rows[key][1] == label][:max_pos]:
            pos_score = scores[positive]
            negatives = [
                key
                for key in ranked
                if rows[key][1] != label
                and 30 * pos_score <= 100 * scores[key] <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, key, pos_score, scores[key])
                for rank, key in enumerate(negatives[:max_neg], 1)
            ]
    return sorted(triplets)


def terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def rank_documents(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Score every document with BM25 and return each query's top ``k`` as ``(query id, rank, document id, score)``."""
    bags = [
        (doc_id, bag)
        for doc_id, text in docs
        if doc_id is not None and (bag := terms(text))
    ]
    num_docs = len(bags)
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def bm25_score(query: Counter, bag: Counter) -> int:
        norm = 75 + 25 * bag.total() * num_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[term] * (10**9 * bag[term] // (1000 * bag[term] + 12 * norm))
            for term in query.elements()
        )

    results = []
    for query_id, text in queries:
        top_k = sorted(
            (-score, doc_id)
            for doc_id, bag in bags
            if (score := bm25_score(terms(text), bag))
        )[:k]
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return sorted(results)
