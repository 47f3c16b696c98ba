"""The corpus pipeline on made-up documents whose fate at each stage is known."""

import random

import pyarrow as pa

import corpus_pipeline
from cropstar.llm.common import BATCH_BYTES, read_table, stored


def _documents():
    """Made-up documents with insults, copies, near copies, an address and odd rows; returns rows, labels and kept ids."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("mar", "ton", "bel", "sil", "gar") for b in ("den", "low", "ric", "vos", "ham", "pet")]
    clean = [" ".join(rng.choices(words, k=60)) for _ in range(120)]
    toxic = [" ".join([*rng.choices(words, k=20), "you stupid idiot", *rng.choices(words, k=20)]) for _ in range(60)]
    near = clean[1].split()
    near[30] = "edited"
    extra = [clean[0], clean[0].upper(), " ".join(near), f"{clean[2]} {clean[3]} write to a.person@mail.example",
             None, "", "  \n"]
    texts = [*clean, *toxic, *extra]
    labels = [(i, 1, int(i >= len(clean))) for i in range(len(clean) + len(toxic))]
    last = len(clean) + len(toxic)
    # Of equal texts the last stays, of near copies the first; null and empty texts are equal.
    kept = set(range(1, len(clean))) | {last + 1, last + 3, last + 5, last + 6}
    return [(i, t, "en", "web", len(t or ""), "x") for i, t in enumerate(texts)], labels, kept


def test_each_stage_keeps_what_it_should(spark, scratch_dir):
    rows, labels, kept = _documents()
    columns = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = read_table(spark, scratch_dir, "documents")
    names, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == names
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic = {i for i, _, label in labels if label}
    assert set(left["toxicity"]) == {r[0] for r in rows} - toxic
    assert set(left["near dedup"]) == set(left["personal data"]) == kept
    address = max(kept) - 3
    changed = {i for i in kept if left["near dedup"][i] != left["personal data"][i]}
    assert changed == {address} and left["personal data"][address].endswith("write to [EMAIL]")

    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == kept
    assert all(len(r.ids) == 4 * r.length for r in pieces.collect())


def test_stored_steps_pass_long_texts_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 1000) as text")
    found = [r["size"] for r in stored(texts.mapInArrow(sizes, "size long"), "test/sizes").collect()]
    assert sum(found) >= 3000 * 5000 and max(found) <= BATCH_BYTES + 10_000
    assert spark.conf.get(name) == before
