"""The vectorised spans against plain Python over the same texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import spans

TEXTS = ["", None, " a  b\n", "a b c d e f a b c d e", "é\tü\nß x", "\n\n", "one", "one", "w " * 40]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t", max_size=20)), max_size=12), st.integers(1, 30))
def test_words_lines_and_runs_match_plain_python(texts, size):
    seen = {}
    rows = 0
    for first, end, part in spans.chunks(pa.array(texts, pa.string()), size):
        start, stop, counts = part.tokens()
        got = [bytes(part.data[a:b]).decode() for a, b in zip(start, stop)]
        assert got == [w for t in texts[first:end] for w in words_of(t)]
        assert counts.tolist() == [len(words_of(t)) for t in texts[first:end]]
        hashes = part.hash_spans(start, stop)
        for w, h in zip(got, hashes.tolist()):
            assert seen.setdefault(w, h) == h
        a, b, n = part.lines()
        assert [bytes(part.data[i:j]).decode() for i, j in zip(a, b)] == [x for t in texts[first:end] for x in (t or "").split("\n")]
        assert n.tolist() == [len((t or "").split("\n")) for t in texts[first:end]]
        runs, per_row = spans.word_runs(hashes, counts, 3)
        want = []
        for t in texts[first:end]:
            w = words_of(t)
            want += [tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        assert len(runs) == len(want) == per_row.sum()
        for key, h in zip(want, runs.tolist()):
            assert seen.setdefault(key, h) == h
        rows += end - first
    assert rows == len(texts)
    assert len(set(seen.values())) == len(seen)


def test_sums_and_lists():
    ((_, _, part),) = spans.chunks(pa.array(["a#b#", "", None, "##"]))
    assert part.sums(spans.byte_set(b"#").astype(np.int64)).tolist() == [2, 0, 0, 2]
    assert spans.list_array(np.arange(3), np.array([2, 0, 1]), pa.int64()).to_pylist() == [[0, 1], [], [2]]
