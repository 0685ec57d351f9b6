"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def contamination(
    text: str | None, items: list[tuple], window: int = 10
) -> tuple[int, set[int], list[str]]:
    """Return the word count, the matched word positions and the ids of the matching benchmark items."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = re.findall(pattern, lower(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(pattern, lower(item_text))
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn_check(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PERSONAL_DATA = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn_check(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def spans(text: str | None, rules: dict) -> list[dict]:
    matched_spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, is_valid) in rules.items()
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]
    return sorted(matched_spans, key=lambda span: span["start"])


def build_span_report(doc: dict, rules: dict) -> dict:
    matched_spans = spans(doc["text"], rules)
    serialized = ",".join(
        f"{span['kind']}:{span['start']}:{span['end']}" for span in matched_spans
    )
    counts = {
        f"n_{kind}": sum(span["kind"] == kind for span in matched_spans)
        for kind in rules
    }
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    return {
        "doc_id": doc["doc_id"],
        **counts,
        "base_sha256": digest,
        "spans": serialized,
    }


def compute_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def extract_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    texts: list[str | None], width: int = 5, threshold: float = 0.75
) -> dict[tuple[int, int], float]:
    sets = [extract_shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    candidate_pairs = (
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if not sets[i].isdisjoint(sets[j])
    )
    similarities = {
        (i, j): Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j]))
        for i, j in candidate_pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= min_similarity
    }


def find_component_ids(n_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
