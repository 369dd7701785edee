"""Packing, token files and token counts against the tokenizer libraries applied to each whole text."""

import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm.packing import pack, pieces_of
from eventide.llm.token_counts import ChunkedCounter, count_tokens
from eventide.llm.token_files import read_token_files, token_rows, with_checksum, write_token_files
from eventide.llm.tokens import encoder_for
from tests.llm.texts import frame, odd_texts, sentences, vocabulary

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i - 1, t) for i, t in enumerate(odd_texts())] + [(None, "no id"), (4, "again"), (4, "again")]
    return frame(spark, rows).repartition(3)


def whole_ids(text):
    return Tokenizer.from_str(vocabulary(BYTE_BPE).decode()).encode(text or "", add_special_tokens=False).ids + [0]


def test_encoder_equals_tokenizers():
    encoder = encoder_for(vocabulary(BYTE_BPE))
    for text in odd_texts():
        assert [*encoder.encode(text), 0] == whole_ids(text)


def test_blank_text_beyond_the_patterns_limit():
    text = " " * 1_500_000 + "x"
    assert [*encoder_for(vocabulary(BYTE_BPE)).encode(text), 0] == whole_ids(text)


@pytest.mark.parametrize("length", [16, 1024])
def test_packing_keeps_every_token_in_full_sequences(docs, length):
    sequences = sorted(pack(docs, vocabulary(BYTE_BPE), length).collect(), key=lambda s: s.sequence_id)
    assert [s.sequence_id for s in sequences] == list(range(len(sequences)))
    assert {s.n_tokens for s in sequences[:-1]} == {length} and 0 < sequences[-1].n_tokens <= length
    stream, texts = [], []
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4").tolist()
        assert len(ids) == s.n_tokens == sum(p.length for p in s.pieces)
        at = 0
        for p in s.pieces:
            assert p.offset == at
            at += p.length
            if p.start == 0:
                texts.append((p.doc_id, []))
            assert texts[-1][0] == p.doc_id and len(texts[-1][1]) == p.start
            texts[-1][1].extend(ids[p.offset : at])
        stream += ids
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(texts, key=key) == sorted(((r.doc_id, whole_ids(r.text)) for r in docs.collect()), key=key)


def test_pieces_carry_the_checksum_of_their_ids(docs):
    sequences = pack(docs, vocabulary(BYTE_BPE), 64)
    rows = {(s.sequence_id, p.offset): zlib.crc32(s.ids[4 * p.offset : 4 * (p.offset + p.length)]) for s in sequences.collect() for p in s.pieces}
    found = pieces_of(sequences).collect()
    assert {(r.sequence_id, r.offset): r.ids_crc32 for r in found} == rows and len(found) == len(rows)


def test_token_files_round_trip(spark, docs, tmp_path):
    write_token_files(docs, path := str(tmp_path / "ids"), vocabulary(BYTE_BPE))
    found = with_checksum(read_token_files(spark, path)).orderBy("start").collect()
    expected, start = [], 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = whole_ids(r.text)
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    assert token_rows(spark, path).where("doc_id = 4").count() == 3


def test_counts_equal_the_model_on_whole_texts(docs):
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary(PIECE_BPE))
    found = count_tokens(docs, vocabulary(PIECE_BPE), limit=100, chunk=700, overlap=8)
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in found.collect())


@pytest.mark.parametrize("chunk", [50, 333, 5000])
def test_splicing_at_any_chunk_length(chunk):
    counter = ChunkedCounter(vocabulary(PIECE_BPE), chunk, overlap=4)
    texts = [t or "" for t in odd_texts()] + [sentences(s, 900, 5000) for s in range(4)]
    assert counter.stable and counter.count(texts) == [len(counter.model.encode(t)) for t in texts]


def test_empty_tables(spark, tmp_path):
    none = frame(spark, [])
    assert pack(none, vocabulary(BYTE_BPE)).count() == 0
    assert count_tokens(none, vocabulary(PIECE_BPE)).count() == 0
    write_token_files(none, path := str(tmp_path / "ids"), vocabulary(BYTE_BPE))
    assert with_checksum(read_token_files(spark, path)).count() == 0
