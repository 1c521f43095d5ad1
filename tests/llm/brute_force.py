"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from hashlib import sha256

from xxhash import xxh64_intdigest


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def fingerprint(text: str | None, width: int = 4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_components(nodes: set, has_edge) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return roots


def near_duplicate_groups(rows: list[tuple], radius: int = 4) -> Counter:
    """Return ``(id, unsigned fingerprint, smallest id in the group)`` for each row."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = find_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= radius
    )
    min_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(
            (p for p in fingerprints if p[0] is not None), reverse=True
        )
    }
    return Counter(
        (doc_id, value, min_ids.get(roots[value])) for doc_id, value in fingerprints
    )


def remove_repeated_windows(rows: list[tuple], width: int) -> Counter:
    """Return ``(id, n_words, n_removed, deduplicated text)`` for each row."""
    min_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_ids |= dict.fromkeys(sliding_windows(split_words(text), width), doc_id)
    result = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, width))
            if doc_id is not None and min_ids[window] < doc_id
        ]
        removed_indices = {i + offset for i in starts for offset in range(width)}
        result[
            doc_id,
            len(words),
            len(removed_indices),
            " ".join(w for i, w in enumerate(words) if i not in removed_indices),
        ] += 1
    return result


def quality_counts(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(sliding_windows(words, 8))
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def find_pattern_secrets(text: str | None) -> list[tuple]:
    """Return ``(kind, start, end)`` for each match of the secret detection regexes."""
    assignment_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(
    sizes: dict, weights: tuple = (5, 2, 1), volume: float = 1.5, max_repeats: float = 2
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > max_repeats * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = max_repeats * sizes[source]
            del uncapped_weights[source]
