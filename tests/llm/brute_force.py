"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations
from math import log2
from unicodedata import category

import numpy as np
import xxhash


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        rb"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "").encode(),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {frozenset(members) for members in components.values()}


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_repeated_runs(words, min_words=6, min_repeats=4):
    """Return the maximal periodic runs, each with its smallest period, and the words left after removing repeats."""
    word_ids = np.unique(
        np.array([word.encode().hex() for word in words]), return_inverse=True
    )[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        spans = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2)
        meets_min_length = spans[:, 1] - spans[:, 0] + period >= max(
            min_words, min_repeats * period
        )
        for start, end in spans[meets_min_length].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    duplicate_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in duplicate_indices]


def reference_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _extract_digits(value):
    return re.sub("[^0-9]", "", value)


def _is_card_number(value):
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return (
        14 <= len(_extract_digits(value)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
        str,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number, _extract_digits),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
        _extract_digits,
    ),
}


def reference_pii_mentions(text):
    """Return (kind, start, end, entity) for each PII mention, sorted by start offset."""
    mentions = [
        (kind, *match.span(), f"{kind}:{normalize(match[0])}")
        for kind, (pattern, is_valid, normalize) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(mentions, key=lambda mention: mention[1])


def reference_personal_data(texts, max_disclosure=0.9, min_documents=2, reach=10):
    """Return (kind, start, end) spans for each text's PII mentions and quasi-identifiers (kind 'term')."""
    parsed_docs = []
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    pair_doc_freq = Counter()
    for text in texts:
        mentions, chars = reference_pii_mentions(text), list(text or "")
        for _, start, end, _ in mentions:
            chars[start:end] = " " * (end - start)
        cleaned_text = "".join(
            char if category(char)[0] in "LM" or category(char) == "Nd" else " "
            for char in chars
        )
        terms = [
            (match[0].lower(), *match.span())
            for match in re.finditer("[^ ]+", cleaned_text)
        ]
        pairs = set()
        for _, start, _, entity in mentions:
            position = sum(term[1] < start for term in terms)
            pairs |= {
                (entity, term[0])
                for term in terms[max(position - reach, 0) : position + reach]
            }
        term_doc_freq.update({term[0] for term in terms})
        entity_doc_freq.update({mention[3] for mention in mentions})
        pair_doc_freq.update(pairs)
        parsed_docs.append((mentions, terms))

    def discloses(term, entity):
        if pair_doc_freq[entity, term] < min_documents:
            return False
        information_content = log2(len(texts) / entity_doc_freq[entity])
        pmi = information_content + log2(
            pair_doc_freq[entity, term] / term_doc_freq[term]
        )
        return pmi > 0 and pmi >= max_disclosure * information_content

    results = []
    for mentions, terms in parsed_docs:
        flagged = [
            ("term", *span)
            for term, *span in terms
            if any(discloses(term, mention[3]) for mention in mentions)
        ]
        results.append(
            sorted(
                [mention[:3] for mention in mentions] + flagged,
                key=lambda finding: finding[1],
            )
        )
    return results
