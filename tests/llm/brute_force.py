"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

from tokenizers import Tokenizer

from meterflow.llm.tokenizer import TOKENIZER_FILE


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@cache
def _tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text, name=TOKENIZER_FILE):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def repeated_spans(texts, length):
    """Return each text's maximal repeated spans and the bytes left after removing them."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(b for b, is_masked in zip(content, mask) if not is_masked))
        )
    return results


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicate_groups(docs, shingle_size, threshold_pct=80):
    """Map each document ID to the smallest ID in its connected component of near-duplicates."""
    sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    parents = {doc_id: doc_id for doc_id in sets}
    postings = defaultdict(list)

    def find(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in sets.items():
        for other, overlap in Counter(
            o for shingle in shingles for o in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(sets[other]) - overlap
            ):
                low, high = sorted((find(doc_id), find(other)))
                parents[high] = low
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return {doc_id: find(doc_id) for doc_id in sets}


def alignment_score(item, passage):
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best, prev_row = max(best, *row), row
    return best


def ppm_bits(training_texts, text, order):
    """Return the code length of ``text`` in bits, using PPM method C with full exclusion."""
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for i, byte in enumerate(example):
            for size in range(min(order, i) + 1):
                counts_by_context[example[i - size : i]][byte] += 1
    bits = 0
    for i, byte in enumerate(text):
        excluded = set()
        for size in range(min(order, i), -1, -1):
            counts = counts_by_context[text[i - size : i]]
            total = sum(n for b, n in counts.items() if b not in excluded) + len(counts)
            if counts:
                bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def group_rows_by(rows, key):
    """Group rows by the value of the ``key`` column."""
    sorted_rows = sorted(rows, key=lambda row: (row[key] is not None, row[key]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[key])
    }
