"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from math import inf

from xxhash import xxh64_intdigest

from tests.llm.samples import Document


def repeated_bytes(
    rows: list[Document], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each row."""
    texts = [
        (inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, text in sorted(texts):
        for i in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[i : i + length], doc_id)
    results = []
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first_doc_ids[text[i : i + length]] < doc_id:
                removed_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removed_mask)], kept_bytes)
        )
    return results


def repeated_windows(rows: list[Document], window: int) -> list[dict]:
    tokenized = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows
    ]
    ngram_counts = Counter(
        w[i : i + window] for w in tokenized for i in range(len(w) - window + 1)
    )
    results = []
    for (doc_id, _), words in zip(rows, tokenized):
        starts = (
            i for i in range(len(words)) if ngram_counts[words[i : i + window]] > 1
        )
        removed = {i + offset for i in starts for offset in range(window)}
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "kept_text": kept_text,
            }
        )
    return results


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def contamination(text: str | None, items: list[Document], window: int) -> dict:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(window, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1) if size}
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(matched_ids - {None}),
        "contaminated": bool(hit_positions),
    }


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    groups = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        frontier = [root] if groups[root] is None else []
        while frontier:
            current = fingerprints[frontier.pop()]
            for i, other in enumerate(fingerprints):
                if (
                    groups[i] is None
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    groups[i] = root
                    frontier.append(i)
    return groups


def top_inner_products(queries: dict, vectors: dict, k: int) -> list[dict]:
    def saturating_dot(left: list, right: list) -> int:
        return max(
            -(2**63), min(sum(int(a) * int(b) for a, b in zip(left, right)), 2**63 - 1)
        )

    results = []
    for query_id, query in queries.items():
        scores = {
            key: saturating_dot(query, vector)
            for key, vector in vectors.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": scores[vec_id],
            }
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results
