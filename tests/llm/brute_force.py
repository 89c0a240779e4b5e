"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def fold(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def ngrams(words, ngram_size):
    return list(zip(*(words[offset:] for offset in range(ngram_size))))


def ngrams_or_whole(words, ngram_size):
    return ngrams(words, min(ngram_size, len(words)))


def quality_measures(text):
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    doc_ngrams = ngrams(words, 5)
    counts = Counter(doc_ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(doc_ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def without_repeated_passages(rows, ngram_size=13):
    """Yield ``doc_id, n_words, n_removed, kept_text`` for each row."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in ngrams(split_words(text), ngram_size):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        doc_ngrams = ngrams(words, ngram_size) if doc_id is not None else []
        removed = {
            i + k
            for i, ngram in enumerate(doc_ngrams)
            if min_doc_ids[ngram] < doc_id
            for k in range(ngram_size)
        }
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text


def contamination(rows, items, ngram_size=10):
    """Yield ``doc_id, n_words, n_hit, item_ids`` for each row."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in ngrams_or_whole(extract_terms(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def near_duplicate_groups(rows, threshold_pct):
    """Return ``doc_id, n_shingles, component_id, kept`` for each row."""
    shingle_sets = [
        (doc_id, set(ngrams_or_whole(split_words(fold(text)), 5)))
        for doc_id, text in rows
    ]
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        if 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)) or find_root(
            id_a
        ) == find_root(id_b):
            continue
        intersection_size = len(a & b)
        if 100 * intersection_size >= threshold_pct * (
            len(a) + len(b) - intersection_size
        ):
            min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
            parents[max_root] = min_root
    return [
        (i, len(shingles), find_root(i), find_root(i) == i)
        for i, shingles in shingle_sets
    ]


def _digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    digits = _digits(value)[::-1]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


_STRUCTURED_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def find_structured_pii_spans(text):
    """Return ``kind, start, end`` for each pattern-matched PII span, ordered by kind and start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _STRUCTURED_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
