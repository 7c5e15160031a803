"""Encoding, packing and record files against the tokenizers library."""

import io
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockwise.llm import tokens
from stockwise.llm.crc32c import crc32c_words
from stockwise.llm.packing import pack_documents, plan_packing
from stockwise.llm.records import iter_records, read_index, token_record_index
from stockwise.llm.tokens import encoder, read_vocabulary
from tests.llm.cases import SCHEMA, crc, rows

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def plain(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_equal_those_of_whole_texts(monkeypatch, path):
    draw = random.Random(1)
    pieces = ["a", "It's", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x01", "é", "́", "Σ", "12", "<|endoftext|>", ".", "中", "😀", "'s"]
    texts = [None, "", *("".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(3000))]
    expected = plain(path, texts)
    ids, ends = encoder(read_vocabulary(path)).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == expected
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 50)  # words are forgotten between slices
    for start in range(0, len(texts), 500):
        ids, ends = encoder(read_vocabulary(path)).encode(pa.array(texts[start : start + 500], pa.string()))
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == expected[start : start + 500]


def test_packing_plan_places_everything_without_gaps():
    draw = random.Random(2)
    for _ in range(100):
        capacity = draw.choice([7, 50, 2048])
        counts = {draw.randint(1, capacity): 10 ** draw.randint(0, 6) for _ in range(draw.randint(0, 30))}
        used, spans = Counter(), []
        for p in plan_packing(counts, capacity):
            assert p.first_piece == used[p.length]
            used[p.length] += p.sequences * p.per_sequence
            spans.append((p.first_sequence, p.first_sequence + p.sequences, p.offset, p.offset + p.length * p.per_sequence))
        assert used == counts
        for edge in {s[0] for s in spans}:
            at = 0
            for _, _, start, end in sorted((s for s in spans if s[0] <= edge < s[1]), key=lambda s: s[2]):
                assert start == at
                at = end
            assert at <= capacity


def test_packed_documents(spark):
    data = rows()
    got = pack_documents(spark.createDataFrame(data, SCHEMA), WORD).collect()
    expected = []
    for row, ids in zip(data, plain(WORD, [r[1] for r in data])):
        ids = [*ids, 0]
        expected += [(row[0], k, s, len(ids[s : s + 2048]), crc(ids[s : s + 2048])) for k, s in enumerate(range(0, len(ids), 2048))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    full = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full[r.sequence_id]
        full[r.sequence_id] += r.length
    assert len(full) <= -(-sum(full.values()) // 2048) + 1
    assert pack_documents(spark.createDataFrame([], SCHEMA), WORD).count() == 0


def test_records_round_trip(spark, scratch):
    data = sorted(rows(), key=lambda r: r[0])
    got = token_record_index(spark.createDataFrame(data, SCHEMA), BYTE, folder=scratch + "/records").collect()
    expected, start = [], 0
    for row, ids in zip(data, plain(BYTE, [r[1] for r in data])):
        expected.append((row[0], start, len(ids) + 1, crc([*ids, 2])))
        start += len(ids) + 1
    assert sorted(map(tuple, got)) == sorted(expected)
    entry = read_index(spark, scratch + "/records").where("doc_id = 6").first()
    with open(f"{scratch}/records/data/{entry.file}", "rb") as file:
        file.seek(entry.position)
        record = file.read(entry.payload_bytes + 16)
    assert next(iter_records(io.BytesIO(record), 2))[1] == 6
    damaged = bytearray(record)
    damaged[30] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        list(iter_records(io.BytesIO(bytes(damaged)), 2))
    assert token_record_index(spark.createDataFrame([], SCHEMA), BYTE).count() == 0


def test_crc32c_of_known_bytes():
    # The published check value of 32 zero bytes.
    assert crc32c_words(np.zeros(8, np.uint32), [8])[0] == 0x8A9136AA
