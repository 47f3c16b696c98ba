"""Duplicate operators against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cropstar.llm import exact_dedup, near_dedup, repeated_passages


def _texts():
    """Made-up texts: copies, near copies, shared passages, repeated words and empty rows."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choices(words, k=120) for _ in range(12)]
    shared = rng.choices(words, k=50)
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for edits in (1, 4, 9):
            near = list(b)
            for at in rng.sample(range(len(near)), edits):
                near[at] = "edited"
            texts.append(" ".join(near))
    texts += [" ".join([*b[:40], *shared, *b[60:]]) for b in base[6:]]
    return [*texts, texts[0], texts[0].upper(), None, "", "  \n", "one", "ONE", "one two", "ha " * 90, "ha " * 90,
            "ÉCOLE", "école"]


def test_exact_groups(make_docs):
    texts = _texts()
    docs = make_docs(texts)
    lower = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    for r in exact_dedup.exact_duplicates(docs, hash_unique=True).collect():
        same = [i for i, t in enumerate(lower) if t == lower[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (same[-1], len(same), r.doc_id == same[-1])
        assert r.text_sha256 == hashlib.sha256(lower[r.doc_id].encode()).hexdigest()
    kept = exact_dedup.deduplicate(docs.union(docs.filter("doc_id < 3")))
    assert kept.columns == docs.columns and kept.count() == len(set(lower))
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def _components(texts, width):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width
                    else {tuple(w)} if w else set())
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    return [len(s) for s in sets], least


@pytest.mark.parametrize("max_pairs", [20_000, 3])
def test_near_groups(make_docs, monkeypatch, max_pairs):
    monkeypatch.setattr(near_dedup, "MAX_PAIRS", max_pairs)
    monkeypatch.setattr(near_dedup, "MAX_DEPTH", 2)
    texts = _texts()
    sizes, least = _components(texts, 4)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(make_docs(texts), width=4).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == \
        [(n, c, c == i) for i, (n, c) in enumerate(zip(sizes, least))]


def _drifting_copies(n):
    """Made-up near copies: each text changes some words of an earlier one, so that distant ones differ."""
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(150)]]
    while len(texts) < n:
        copy = list(rng.choice(texts[-40:]))
        for at in rng.sample(range(150), 4):
            copy[at] = f"e{len(texts)}-{at}"
        texts.append(copy)
    return [" ".join(t) for t in texts]


def test_crowded_groups_are_linked(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 32)
    texts = _drifting_copies(600)
    got = near_dedup.near_duplicates(make_docs(texts), width=1).collect()
    # Each text is 95 % like the one it was made from, so that all are linked.
    assert {r.component_id for r in got} == {0} and len(got) == len(texts)


def test_a_node_returns_one_link_for_each_joined_group():
    # Made-up sets: 300 near copies of one set, 300 of another, and a set of its own.
    rng = np.random.default_rng(2)
    bases = rng.integers(0, 1 << 62, (2, 200), np.uint64)
    sets = [np.sort(np.r_[bases[k % 2][:190], rng.integers(0, 1 << 62, 10, np.uint64)]) for k in range(600)]
    sets.append(np.sort(rng.integers(0, 1 << 62, 200, np.uint64)))
    n = len(sets)
    rows = pa.table({"node": pa.array([7] * n), "id": pa.array(range(n)), "component": pa.array(range(n)),
                     "shingles": pa.array([s.tobytes() for s in sets])})
    links = near_dedup._joining_links(rows).to_pylist()
    assert len(links) == 598 and all(link["a"] % 2 == link["b"] % 2 and n - 1 not in link.values() for link in links)


def _texts_of_common_passages(n, passages=40):
    """Made-up pairs of texts at exactly the threshold: 160 words of passages that half of all texts hold, 20 of their own."""
    rng = random.Random(5)
    held = [rng.sample(range(passages), passages // 2) for _ in range(n // 2)]
    return [" ".join([*(f"p{p}-{i}" for p in held[k // 2] for i in range(8)), *(f"o{k}-{i}" for i in range(20))])
            for k in range(n)]


def test_near_pairs_that_meet_in_large_nodes_only(make_docs, monkeypatch):
    # Every node counts as large, as it would among very many texts, until the last level.
    monkeypatch.setattr(near_dedup, "MAX_PAIRS", 0)
    monkeypatch.setattr(near_dedup, "MAX_DEPTH", 8)
    got = near_dedup.near_duplicates(make_docs(_texts_of_common_passages(400)), width=1).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


@pytest.mark.parametrize("many", [1000, 1])
def test_repeated_passages(make_docs, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY_SURROUNDINGS", many)
    texts = _texts()
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(make_docs(texts)).collect()}
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
