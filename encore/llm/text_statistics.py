"""Counts that describe a text, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from encore.llm.spans import BASE, Texts, byte_set, ragged_range, row_ids, word_runs

SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = byte_set(b"abcdefghijklmnopqrstuvwxyz")
DIGITS = byte_set(b"0123456789")
STOPS = byte_set(b".!?")
PUNCTUATION = byte_set(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
#: The first byte of a code point in UTF-8; the others lie in 0x80-0xBF.
CODE_POINT = ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))


def repeated(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks items that occur twice or more in their row, and all but one of each set of equal items."""
    key = h + row.astype(np.uint64) * np.uint64(BASE)
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    extra, twice = np.zeros(len(h), bool), np.zeros(len(h), bool)
    extra[order[1:]] = twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, extra


def word_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Exact counts per text.

    words, word_chars (code points in words), symbols, dup_lines (lines with a
    word, equal to an earlier line), repeat_words (words in 3-word windows
    found twice or more in the text), adjacent (words equal to the word
    before), distinct_words.
    """
    start, end, counts = texts.tokens()
    row = row_ids(counts)
    words = texts.hash_spans(start, end)
    points = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(CODE_POINT[texts.data], out=points[1:])

    total = lambda values, rows: np.bincount(rows, values, texts.rows).astype(np.int64)
    windows, per_row = word_runs(words, counts, 3)
    windows_in = np.where(counts >= 3, per_row, 0)
    windows = windows[np.repeat(counts >= 3, per_row)]
    twice, _ = repeated(row_ids(windows_in), windows)
    inside = np.zeros(len(words) + 2, bool)
    first = np.cumsum(counts) - counts
    begins = np.repeat(first, windows_in) + ragged_range(windows_in)
    for k in range(3):
        inside[begins[twice] + k] = True

    a, b, lines = texts.lines()
    line_row = row_ids(lines)
    filled = np.searchsorted(start, b) > np.searchsorted(start, a)
    line_row, a, b = line_row[filled], a[filled], b[filled]
    _, extra = repeated(line_row, texts.hash_spans(a, b))

    next_to = np.zeros(len(words), bool)
    next_to[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    _, seen = repeated(row, words)
    return {
        "words": counts.astype(np.int64),
        "word_chars": total(points[end] - points[start], row),
        "symbols": texts.sums(SYMBOLS.astype(np.int64)),
        "dup_lines": total(extra, line_row),
        "repeat_words": total(inside[: len(words)], row),
        "adjacent": total(next_to, row),
        "distinct_words": total(~seen, row),
        "lines": lines.astype(np.int64),
    }
