"""Trained operators on held-out labels, personal data against plain patterns, vectors against brute force."""

import re

import numpy as np
from pyspark.sql import functions as F

from cropstar.llm import nearest_vectors, personal_data, quality_resampling, toxicity


def test_toxicity_on_held_out_labels(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    got = toxicity.score_documents_job(spark, mid_dir).join(labels, "doc_id").filter("held_out").collect()
    clean = [r.predicted for r in got if r.toxic == 0]
    toxic = [r.predicted for r in got if r.toxic == 1]
    assert sum(clean) <= 0.05 * len(clean) and sum(toxic) >= 0.5 * len(toxic)


def test_kernel_tolerates_inserted_characters():
    kernel = toxicity.WordKernel(["stupid"])
    near, far = kernel.describe(["you stuxpid", "the studio opened"])[:, 0]
    assert near > 0.2 > far


def test_kernel_is_exact_for_repeated_letters():
    landmarks = ["banana", "letter", "stupid"]
    words = ["bananas", "letters", "lettre", "stuupid", "banana"]
    kernel = toxicity.WordKernel(landmarks)
    for word, got in zip(words, kernel.describe(words)):
        ours = toxicity.subsequences(word)
        for landmark, value in zip(landmarks, got):
            exact = sum(w * ours.get(k, 0) for k, w in toxicity.subsequences(landmark).items())
            expected = exact ** toxicity.POWER if exact >= toxicity.LEAST_LIKENESS else 0
            assert abs(value - expected) < 1e-4


def test_kernel_reads_words_spelled_letter_by_letter():
    kernel = toxicity.WordKernel(["idiot"])
    spaced = kernel.describe(["you i d i o t", "such an i.d.i.o.t!", "I - D - I - O - T", "i_d_i_o_t", "what a i d i o t"])
    assert (spaced[:, 0] > 0.5).all() and kernel.describe(["plan b or c"])[0, 0] == 0


def test_toxicity_without_labels(make_docs):
    docs = make_docs(["some text", None, ""])
    model = toxicity.train(docs.select("doc_id", "text", F.lit(0).alias("toxic")).limit(0))
    assert all(r.score < 0.5 for r in toxicity.score(docs, model).collect())


def test_personal_data_positions_and_redaction(make_docs):
    # Made-up contact data, card numbers and odd neighbours.
    texts = ["mail a.b@c.de, d@e.f_g@h.i and +1 (980) 555-6268.", "éé 10.0.0.1 1.2.3.4.5.6.7.8 999.1.1.1",
             "4111 1111 1111 1111 or 4111111111111112", "+49 30 123456\n+1", None, "", "1" * 5000, "a" * 20000,
             "x@y.z x@y.z"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    found = {i: [(texts[i] or "")[s.start:s.end] for s in got[i].certain] for i in got}
    assert found[0] == ["a.b@c.de", "d@e.f", "_g@h.i", "+1 (980) 555-6268"]
    assert found[1] == ["10.0.0.1", "1.2.3.4", "5.6.7.8"]
    assert found[2] == ["4111 1111 1111 1111"] and found[3] == ["+49 30 123456"]
    assert found[4] == found[5] == found[6] == found[7] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(make_docs(texts)).collect()}
    assert clean[8] == "[EMAIL] [EMAIL]" and clean[4] is None and clean[7] == texts[7]
    assert clean[3] == "[PHONE]\n+1" and not re.search("@", clean[0])


def test_personal_data_in_a_text_full_of_numbers(make_docs):
    # Made-up numbers: many phone numbers among many digit groups that are none.
    text = " ".join(f"+49 30 {i:06d}x 10.0.0.{i % 300} 12-34-56" for i in range(5000))
    spans = personal_data.find_personal_data(make_docs([text])).first().certain
    phones, ips = ([text[s.start:s.end] for s in spans if s.kind == k] for k in ("phone", "ip"))
    assert phones == [f"+49 30 {i:06d}" for i in range(5000)]
    assert ips == [f"10.0.0.{i % 300}" for i in range(5000) if i % 300 < 256]


def test_phone_numbers_without_country_code(make_docs):
    # Made-up phone numbers, most with a country code, among dates and counts.
    numbers = [f"({200 + i}) 555-{1000 + 7 * i}" for i in range(200)]
    texts = [f"please call me +1 {n} today" for n in numbers[:150]]
    texts += [f"please call me {n} today" for n in numbers[150:]]
    texts += [f"on 20{i % 90 + 10}-0{i % 9 + 1}-1{i % 9} we sold {i + 10} {i + 20} bags" for i in range(200)]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    assert all([texts[i][s.start:s.end] for s in got[i]] == [numbers[i]] for i in range(150, 200))
    assert not any(got[i] for i in range(200, 400))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = np.r_[rng.standard_normal((1500, 24)), np.ones((30, 24))]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, len(x), 50):
        cosine = unit @ unit[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -cosine.round(12))) if i != q][:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], cosine[[r.vec_id for r in mine]])
        hits, total = hits + len({r.vec_id for r in mine} & set(order)), total + 5
    assert hits >= 0.9 * total
    few = nearest_vectors.nearest(vectors.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and nearest_vectors.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_resampling_prefers_good_texts(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    drawn = quality_resampling.resample_documents_job(spark, mid_dir)
    assert drawn.filter("selected").count() == drawn.count() // 2
    share = {r.quality: r.s for r in drawn.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("selected").cast("int")).alias("s")).collect()}
    assert share[1] > 2 * share[0]


def test_phone_number_model_learns_from_every_example(make_docs):
    # Made-up texts full of dates, which are counterexamples of phone numbers.
    found = personal_data.find_candidates(make_docs(["on 2020-01-02 or " * 100] * 450))
    assert personal_data.labelled_examples(found).groupBy("label").sum("n").collect() == [(0.0, 45_000)]
