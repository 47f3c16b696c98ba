"""Fill-in-the-middle texts against plain slicing of lines."""

import random
import re

from pyspark.sql import functions as F

from cropstar.llm.fill_in_middle import SkipList, draws_of, fill_in_middle, line_widths, restored


def test_skip_list_equals_prefix_sums():
    rng = random.Random(3)
    for n in [*range(20), 63, 64, 65, 511, 513, 5000]:
        widths = [rng.randint(1, 90) for _ in range(n)]
        index = SkipList(widths)
        for rank in {*rng.choices(range(n + 1), k=40), 0, n}:
            assert index.code_points_before(rank) == sum(widths[:rank])


def _texts():
    """Made-up texts with odd line ends, wide characters, markers and empty rows."""
    rng = random.Random(4)
    parts = ["\n", "\r\n", "line\n", "zwölf \U0001f33d\n", "\u2028", "a b", " ", "\x0b\n"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(60)] + [
        None, "", "holds <S> already\n", "one", "\n", "x\n" * 30_000]


def test_documents_are_cut_at_lines_and_rebuilt(make_docs):
    texts = _texts()
    rows = fill_in_middle(make_docs(texts)).withColumn("back", restored()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r.back == text and r.n_lines == len(lines) == len(line_widths(text))
        if not text or "<S>" in text:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        draws = draws_of(7, r.doc_id)
        i, j = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:i], lines[i:j], lines[j:]))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert (r.form, r.output) == (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if draws[3] % 100 < 50 else
                                      ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_shares_and_odd_rows(make_docs):
    docs = make_docs(["a\nb\nc"] * 300)
    forms = fill_in_middle(docs, transformed=40, suffix_first=0).groupBy("form").count().collect()
    counts = {r["form"]: r["count"] for r in forms}
    assert set(counts) == {"plain", "psm"} and 80 < counts["psm"] < 160
    assert fill_in_middle(docs.limit(0)).count() == 0
    unnamed = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    assert unnamed.transform(fill_in_middle).select(restored()).first()[0] == "a\nb\nc"
