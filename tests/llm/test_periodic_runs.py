"""Periodic runs against a search over all periods and starts."""

import hashlib
import random

from cropstar.llm.periodic_runs import collapse, find_runs, periodic_runs, summarize_runs


def _brute_force(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start:end + period]
            smallest = next((q for q in range(1, period + 1) if run[q:] == run[:-q]), period)
            if length >= max(6, 4 * period) and smallest == period:
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _word_lists():
    """Made-up word lists over small alphabets, with planted repeats."""
    rng = random.Random(5)
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 5)):
            unit = rng.choices("abc", k=rng.randint(1, 9))
            words += (unit * rng.randint(1, 8))[:rng.randint(1, 60)]
            words += rng.choices("abcd", k=rng.randint(0, 4))
        yield words


def test_runs_equal_brute_force():
    n_runs = 0
    for words in _word_lists():
        expected = _brute_force(words)
        assert find_runs(words) == expected, words
        n_runs += len(expected)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapse(words, expected) == [w for i, w in enumerate(words) if i not in dropped]
    assert n_runs > 1000


def test_one_word_repeated_many_times_takes_few_steps():
    assert find_runs(["ha"] * 300_000) == [(0, 300_000, 1)]


def test_documents(make_docs):
    texts = ["a b c " * 5, "x\tx\nx x\x0bx  x", None, "", " \n ", "no runs here", "a\u00a0b " * 6 + "end", "a b c " * 5]
    docs = make_docs(texts)
    runs = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert runs[0].collapsed == "a b c" and [tuple(r) for r in runs[0].runs] == [(0, 15, 3)]
    assert runs[1].collapsed == "x" and runs[6].collapsed == "a\u00a0b end"
    assert all(runs[i].runs == [] for i in (2, 3, 4, 5))

    rows = {r.doc_id: r for r in summarize_runs(docs).collect()}
    assert tuple(rows[0])[1:6] == (1, 0, 15, 3, 5000) == tuple(rows[7])[1:6]
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert rows[2].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarize_runs(docs.limit(0)).count() == 0


def test_longest_run_is_the_first_of_equals(make_docs):
    text = "a a a a a a b c c c c c c d d d d d"
    row = summarize_runs(make_docs([text])).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 6, 1)
