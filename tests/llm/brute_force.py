"""Brute-force reference implementations of the corpus operators, written for clarity over scale."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def summarize_spans(text, rules):
    """Return span counts per kind and a digest of the spans, given ``kind: (pattern, is_valid)``."""
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(len(rules))]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def secrets(text):
    rules = {
        "assign": (
            f"(?ai){SECRET_ASSIGNMENT_PATTERN}",
            lambda match: len(match[2]) >= 6,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return summarize_spans(text, rules)


def personal_data(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card(match):
        luhn_digits = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        ]
        return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return summarize_spans(text, rules)


def quality_measures(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def license_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def remove_repeated_substrings(texts, length=50):
    """Return ``{doc_id: (total bytes, removed bytes, removed runs, digest of retained bytes)}``."""
    seen_windows, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                mask[start : start + length] = b"x" * length
        seen_windows.update(windows)
        retained_hash = hashlib.sha256(
            bytes(byte for byte, masked in zip(data, mask) if not masked)
        )
        runs = re.findall(b"x+", mask)
        result[doc_id] = (
            len(data),
            mask.count(b"x"),
            len(runs),
            retained_hash.hexdigest(),
        )
    return result


def shingles(words, width=5):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def compute_overlaps(texts, items, percent=80):
    """Return ``{(doc_id, item_id): containment}`` for pairs that meet the threshold."""

    @cache
    def tokenize(text):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())

    @cache
    def get_shingles(text, width):
        return shingles(tokenize(text), width)

    overlaps = {}
    for item_id, item in items.items():
        width = min(len(tokenize(item)), 5)
        for doc_id, text in texts.items():
            item_shingles = get_shingles(item, width)
            n_shared = len(item_shingles & get_shingles(text, width))
            if item_shingles and 100 * n_shared >= percent * len(item_shingles):
                overlaps[doc_id, item_id] = n_shared / len(item_shingles)
    return overlaps


def jaccard_components(texts, percent=80):
    """Return ``{doc_id: (shingle count, component ID, link count)}``."""
    shingle_sets = {
        doc_id: shingles(re.findall(WORD_PATTERN, ascii_lower(text)))
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for left, right in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            link_counts.update([left, right])
            if right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in shingle_sets
    }


def unigram_scores(texts, train_ids):
    """Return ``{doc_id: (token count, in-vocabulary count, training token count, score)}``."""
    tokens = {
        doc_id: [*re.findall(WORD_PATTERN, ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    n_train_tokens = counts.total()
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            n_train_tokens,
            sum(
                math.log10(
                    (counts[t] + 0.5) / (n_train_tokens + 0.5 * (len(counts) + 1))
                )
                for t in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


class ContextTree:
    """Textbook context tree weighting (CTW).

    A bit's probability is the ratio of the weighted probability Pw with and without that bit.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = Counter()
        self.children = defaultdict(set)
        self.weighted = cache(self._weighted)
        for text in texts:
            for bit_prefix, context, bit in self._bits(text):
                for length in range(depth + 1):
                    self.counts[bit_prefix, context[:length], bit] += 1
                    self.children[bit_prefix, context[:length]].add(
                        context[: length + 1]
                    )

    def score(self, text):
        log_ratios = (
            self.weighted(bit_prefix, b"", (context, bit))
            - self.weighted(bit_prefix, b"", None)
            for bit_prefix, context, bit in self._bits(text)
        )
        return sum(log_ratios) / math.log(10)

    def _bits(self, text):
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_idx in range(8):
                yield bits[:bit_idx], data[pos - self.depth : pos][::-1], bits[bit_idx]

    def _weighted(self, bit_prefix, node, observation):
        zeros, ones = (
            self.counts[bit_prefix, node, b] + bool(observation and observation[1] == b)
            for b in "01"
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) == self.depth:
            return log_kt
        on_path = {observation[0][: len(node) + 1]} if observation else set()
        log_children = sum(
            self.weighted(bit_prefix, child, observation if child in on_path else None)
            for child in self.children[bit_prefix, node] | on_path
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )
