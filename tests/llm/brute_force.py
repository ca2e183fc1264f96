"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import lower, words


def text_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    metrics = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, failed, not failed


def component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_groups(texts, shingle_size):
    def make_shingles(tokens):
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = [
        (doc_id, make_shingles(words(lower(text)))) for doc_id, text in texts
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and x
        and 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    ]
    labels = component_labels([doc_id for doc_id, _ in texts], edges)
    return [
        (i, len(shingles), labels[i], labels[i] == i) for i, shingles in shingle_sets
    ]


def personal_data(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def secrets(text):
    keyword_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    detectors = {
        "assign": (
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(texts, window_size):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    counts = Counter(
        hash(data[i : i + window_size])
        for _, data in encoded
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[hash(data[i : i + window_size])] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )
