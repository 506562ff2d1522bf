import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opinari.llm import packing, token_files, tokens
from opinari.llm.textbytes import flat
from opinari.llm.tokens import Encoder, read_tokenizer
from tests.llm.rows import empty_documents, odd_documents, prose

import pyarrow as pa

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
ENCODER = Encoder(read_tokenizer(VOCABULARY))


def ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.text("aB ,.'1é|<>\n", max_size=30),
                          st.sampled_from(["<|endoftext|>", "x<|EndOfText|>'s", "a̸b ≠"])),
                max_size=5))
def test_encoder_equals_the_library(texts):
    found, ends = ENCODER.encode(*flat(pa.array(texts, pa.string())))
    assert [found[a:b].tolist() + [1] for a, b in zip(ends, ends[1:])] == [ids(t) for t in texts]


def test_words_are_encoded_once_and_stay_right_when_places_run_out(monkeypatch):
    many = [" ".join(f"{a}{b}{c}" for b in "abcdefgh" for c in "uvwxyz") for a in "mnopqrst"]
    asked = []
    for places, kept, most in ((1 << 20, 1 << 22, 384), (64, 500, 10_000)):
        monkeypatch.setattr(tokens, "PLACES", places)
        monkeypatch.setattr(tokens, "KEPT_IDS", kept)
        encode = Encoder(read_tokenizer(VOCABULARY))
        alone = encode._ids
        monkeypatch.setattr(encode, "_ids", lambda part: asked.append(part) or alone(part))
        for text in many * 3:
            assert encode.encode(*flat(pa.array([text])))[0].tolist() + [1] == ids(text)
        assert len(asked) <= most


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**64 - 1))),
       st.integers(1, 900))
def test_packed_ids_come_back(values, times):
    values = np.array(values * times, np.uint64)
    words, starts = token_files.pack(values)
    assert (token_files.unpack(words, starts, len(values)) == values).all()


def test_files_hold_every_document_in_order(spark, tmp_path):
    docs = odd_documents(spark, [prose(i, 50 * i) for i in range(40)])
    token_files.write_tokens(docs.repartition(5), str(tmp_path / "t"), VOCABULARY)
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(),
                  key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id))
    assert [r.doc_id for r in rows] == [d.doc_id for d in want]
    at = 0
    for r, d in zip(rows, want):
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == ids(d.text)
        at += len(r.ids) // 4
    token_files.write_tokens(empty_documents(spark), str(tmp_path / "e"), VOCABULARY)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_packing_places_every_id_once(spark):
    docs = odd_documents(spark, [prose(i, 7 * i) for i in range(90)])
    rows = packing.pack_documents(docs.repartition(4), VOCABULARY, 256).collect()
    want = defaultdict(list)
    for d in docs.collect():
        want[d.doc_id].append(ids(d.text))
    sequences = defaultdict(list)
    for r in rows:
        part = np.array(want[r.doc_id][0][r.start:r.start + r.length], "<u4")
        assert r.start == 256 * r.piece and len(part) == r.length
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    total = sum(len(x) for texts in want.values() for x in texts)
    assert sum(r.length for r in rows) == total
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= total / 256 * 1.02 + 1
    assert packing.pack_documents(empty_documents(spark), VOCABULARY).count() == 0


@pytest.mark.parametrize("counts", [{10: 1}, {3: 7, 4: 5, 10: 2}, {1: 1000, 6: 333, 5: 500}])
def test_plan_equals_best_fit_one_by_one(counts):
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = [r for r in room if r >= length]
            room.append((room.pop(room.index(min(fit))) if fit else 10) - length)
    plan = packing.best_fit(counts, 10)
    used = {s for (length, rank, first, each, _), end in zip(plan, [*plan[1:], None])
            for s in range(first, first + -(-((end[1] if end is not None and end[0] == length
                                               else counts[length]) - rank) // each))}
    assert len(used) == len(room)
