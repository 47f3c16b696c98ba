"""Parity of the chunked encoders with the libraries they stand for."""

import gc
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cropstar.llm import packing, sentencepiece_codec, token_counts
from cropstar.llm.common import release_worker_model
from cropstar.llm.sentencepiece_model import PieceModel, load_model
from cropstar.llm.tokenizing import ChunkCache, WordEncoder

# Made-up texts with odd characters, runs of spaces and marker strings.
ODD = ["", " ", "   \n\n  ", "a", "  two  spaces ", "It's 5² ¼ don't\tfoo\r\nİstanbul ΣΑΣ",
       "<|endoftext|>x a<|startoftext|> \x1c\x85b 'LL ß ŉ 漢字　x", "▁ mark", "<s> </s> <0x0A>",
       "no" * 3000, "\U0001f600\U0001f600 é é", "word " * 2000, "x\u0000y"]


def _random_texts(n=200):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzéü ,.'\n  AEIOU0123"
    return ["".join(rng.choices(letters, k=rng.randrange(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def codec():
    return sentencepiece_codec.SentencePieceCodec(load_model())


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    text = packing.load_tokenizer()
    whole, ours = Tokenizer.from_str(text), WordEncoder(text)
    texts = ODD + _random_texts()
    for t, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, ours.dtype).tolist() == whole.encode(t, add_special_tokens=False).ids


def test_codec_equals_sentencepiece_and_round_trips(codec):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ODD + _random_texts()
    encoded, corrected = codec.encode(texts)
    for t, ids, n in zip(texts, encoded, corrected):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(t), t
        assert codec.decode(ids) == t.replace("▁", " ")
        assert codec.decode(ids) == library.decode(np.frombuffer(ids, "<u4").tolist())
    assert sum(corrected) == 0


def test_counts_equal_the_unigram_tokenizer():
    from tokenizers import Tokenizer, models, normalizers
    model = PieceModel.parse(load_model())
    whole = Tokenizer(models.Unigram(list(zip(model.pieces, model.scores)), model.unk_id, True))
    whole.normalizer = normalizers.Replace(" ", "▁")
    counter = token_counts.TokenCounter(model)
    texts = ODD + _random_texts()
    expected = [len(whole.encode(f" {t}", add_special_tokens=False).ids) if t else 0 for t in texts]
    assert counter.count(texts) == expected


def test_jobs_on_odd_rows(make_docs):
    docs = make_docs([*ODD, None, ODD[5], ODD[5]])
    coded = {r.doc_id: r for r in sentencepiece_codec.decode(
        sentencepiece_codec.encode(docs, load_model()), load_model()).collect()}
    assert len(coded) == len(ODD) + 3 and coded[len(ODD)].ids == b""
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, load_model()).collect()}
    assert counts[len(ODD)] == 0 and counts[5] == counts[len(ODD) + 1]
    assert token_counts.count_tokens(docs.limit(0), load_model()).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_packing_puts_every_id_in_one_place(make_docs, partitions):
    from tokenizers import Tokenizer
    texts = [*ODD, None, *_random_texts(40)]
    docs = make_docs(texts, partitions=partitions)
    text = packing.load_tokenizer()
    whole = Tokenizer.from_str(text)
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    pieces = packing.pack(docs, text, sequence_tokens=64).collect()
    taken, filled = {i: 0 for i in ids}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == taken[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        taken[p.doc_id] += p.length
        piece = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert zlib.crc32(piece) == p.ids_crc32
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert taken == {i: len(v) for i, v in ids.items()}
    for s, spans in filled.items():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)])]
        assert [o for o, _ in sorted(spans)] == ends[:-1]
        assert ends[-1] == 64 or s == max(filled)
    assert packing.pack(docs.limit(0), text).count() == 0


def test_packed_pieces_hold_the_ids_of_their_documents(make_docs):
    from tokenizers import Tokenizer
    texts = [*ODD, None, *_random_texts(20)]
    text = packing.load_tokenizer()
    whole, found = Tokenizer.from_str(text), {}
    for p in sorted(packing.pack(make_docs(texts), text, sequence_tokens=64).collect(), key=lambda p: p.start):
        found.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert found == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_packing_leaves_no_second_model_in_worker_processes(spark, make_docs):
    def encoders(batches):
        release_worker_model()
        for _ in batches:
            n = sum(type(o).__name__ == "WordEncoder" for o in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    assert packing.pack(make_docs(_random_texts(40), partitions=16), packing.load_tokenizer()).count()
    assert {r.n for r in spark.range(0, 64, 1, 64).mapInArrow(encoders, "n long").collect()} == {0}


def test_word_encoder_keeps_the_ids_of_a_word_once():
    encoder = WordEncoder(packing.load_tokenizer())
    encoder.encode(["alpha beta, (gamma)"])
    assert {"beta", "gamma"} < set(encoder._word_ids) and "alpha" not in encoder._word_ids
    assert "alpha" in encoder._chunks._recent


def test_codec_encodes_in_blocks_and_decodes_without_an_encoder(monkeypatch):
    texts = [t or "" for t in [*ODD, *_random_texts(5)]]
    whole = sentencepiece_codec.SentencePieceCodec(load_model()).encode(texts)
    monkeypatch.setattr(sentencepiece_codec, "CHUNKS_AT_ONCE", 3)
    assert sentencepiece_codec.SentencePieceCodec(load_model()).encode(texts) == whole
    decoder = sentencepiece_codec.SentencePieceCodec(load_model())
    decoder.decode(whole[0][-1])
    assert not {"_tokenizer", "_reference"} & set(vars(decoder))


def test_frequent_chunks_stay_cached_while_rare_ones_pass():
    computed = []

    def lengths(chunks):
        computed.extend(chunks)
        return map(len, chunks)

    cache = ChunkCache(lengths, max_entries=40, max_chars=8)
    for i in range(50):
        rare = [f"r{i}x{k}" for k in range(9)]
        assert cache.values([["often", *rare], ["often", "longer than kept"]]) == [
            [5, *map(len, rare)], [5, 16]]
        assert len(cache._recent) + len(cache._older) <= 40
    assert computed.count("often") == 1
    assert computed.count("longer than kept") == 50
