"""Naive reference implementations of the operators, over lists of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict
from math import inf

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import ascii_lower, split_on_whitespace


def remove_shared_lines(rows, min_documents=2, min_chars=10, keep_first=True):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    split_docs = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for _, rank, lines in split_docs:
        for line in lines:
            ranks_by_line[normalize(line)].add(rank)
    duplicates = {
        line
        for line, ranks in ranks_by_line.items()
        if len(line) >= min_chars and len(ranks) >= min_documents
    }
    for doc_id, rank, lines in split_docs:
        kept_lines = [
            line
            for line in lines
            if normalize(line) not in duplicates
            or (keep_first and rank == min(ranks_by_line[normalize(line)]))
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def naive_substring_dedup(rows, window_size):
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window_size]
        for text in encoded_texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, encoded_texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = True
        removed_spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), removed_spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    ).items()
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for value, n in hash_counts if value >> bit & 1) > len(shingles)
    )


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def find_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def naive_simhash_groups(rows):
    simhashes = [fingerprint(text) for _, text in rows]
    components = find_components(simhashes, find_hamming_pairs(set(simhashes), 2))
    for (doc_id, _), simhash in zip(rows, simhashes):
        ids = [
            other_id
            for (other_id, _), other_hash in zip(rows, simhashes)
            if other_hash in components[simhash] and other_id is not None
        ]
        yield doc_id, simhash, min(ids, default=None)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_phrase_spans(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            matched += word == phrase[matched]
            if matched == len(phrase):
                yield start, end
                break


def naive_contamination_report(rows, benchmark_items, slop=0):
    tokenized_items = [
        ("" if item_id is None else str(item_id), tokenize_words(text))
        for item_id, text in benchmark_items
    ]
    ngrams = [
        (item_id, words[i : i + 10])
        for item_id, words in tokenized_items
        if words
        for i in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words = tokenize_words(text)
        matches = [
            (item_id, span)
            for item_id, ngram in ngrams
            for span in find_phrase_spans(words, ngram, slop)
        ]
        matched_positions = {i for _, span in matches for i in range(*span)}
        yield doc_id, len(words), len(matched_positions), sorted(
            {item_id for item_id, _ in matches}
        ), bool(matches)


def naive_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def naive_base_spans(text):
    candidates = (
        (pii_type, is_valid, re.finditer(pattern, text or ""))
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
    )
    return [
        (pii_type, *match.span())
        for pii_type, is_valid, matches in candidates
        for match in matches
        if is_valid(match[0])
    ]
