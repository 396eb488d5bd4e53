"""Byte-level BPE against an independent encoder, and token records by round trip."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import struct
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tailback.errors import InvalidSetting
from tailback.llm import bpe, records
from tailback.llm.word_memo import SPLIT_PATTERN, WordTokenCache
from tests.llm import corpus

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("aest' \n\t.,!1-é\u00a0\u2003\u3000\u0085\u1680東🙂"), max_size=60
)


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    ranks = bpe.read_ranks(str(TOKENIZER_DIR / f"{request.param}.tiktoken"))
    return bpe.Encoder(bpe.Vocabulary.of(ranks)), make_reference_encoder(ranks)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_word_cache_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    cache = WordTokenCache(
        lambda chunks: map(encoder.encode, chunks), encoder.token_sizes
    )
    for _ in range(2):
        assert cache(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_reference_on_random_vocabularies(seed):
    rng = random.Random(seed)
    ranks = dict(BYTE_RANKS)
    tokens = [b"a", b"b", b"c"]
    for _ in range(200):
        pair = rng.choices(tokens, k=2)
        if make_reference_encoder(ranks)(b"".join(pair).decode()) == [
            ranks[part] for part in pair
        ]:
            tokens.append(b"".join(pair))
            ranks[tokens[-1]] = len(ranks)
        if len(tokens) > 20:
            break
    encode = bpe.Encoder(bpe.Vocabulary.of(ranks)).encode
    reference_encode = make_reference_encoder(ranks)
    for _ in range(200):
        text = b"".join(rng.choices(tokens, k=rng.randint(1, 12))).decode()
        assert encode(text) == reference_encode(text)


def test_encodes_long_single_piece_in_linear_time(encoders):
    encoder, reference_encode = encoders
    random_text = "".join(random.Random(0).choices("etaoin", k=50_000))
    for piece in ("a" * 50_001, "-" * 20_003, random_text):
        start_time = time.process_time()
        ids = encoder.encode(piece)
        assert time.process_time() - start_time < 5
        assert ids == reference_encode(piece)


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = BYTE_RANKS | {b"abc": 256}
    text = "abc,abc,abcabc abc"
    assert bpe.Encoder(bpe.Vocabulary.of(ranks)).encode(text) == make_reference_encoder(
        ranks
    )(text)


def test_rejects_invalid_vocabularies():
    with pytest.raises(InvalidSetting, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})
    with pytest.raises(InvalidSetting, match="before one of its parts"):
        bpe.Vocabulary.of(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_encode_decode_round_trips_edge_case_rows(spark):
    rows = corpus.make_edge_case_rows()
    reference_encode = make_reference_encoder(bpe.read_ranks())
    encoded_df = bpe.encode(
        corpus.with_conflicting_columns(corpus.create_text_df(spark, rows))
    )
    actual = encoded_df.withColumn("decoded", bpe.decode("ids")).collect()
    assert corpus.sort_rows(
        (row.doc_id, row.text) for row in actual
    ) == corpus.sort_rows(rows)
    for row in actual:
        text = row.text or ""
        ids = reference_encode(text)
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), text.encode())
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.computed == "extra"


def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(PythonException):
        spark.range(1).select(bpe.decode(lit([1, 60_000]))).collect()


def encode_documents(rows, tokenizer_file: str = "byte_bpe_50k.json") -> list[tuple]:
    encode = Tokenizer.from_file(str(TOKENIZER_DIR / tokenizer_file)).encode
    return [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> Path:
    dataset_dir = tmp_path_factory.mktemp("token records") / "dataset"
    docs_df = corpus.with_conflicting_columns(
        corpus.create_text_df(spark, corpus.make_edge_case_rows())
    )
    records.write_records(docs_df, str(dataset_dir), shards=4)
    return dataset_dir


def test_reads_records_in_order_with_start_offsets(spark, written):
    actual = records.read_records(spark, str(written)).collect()
    assert corpus.sort_rows(
        (row.doc_id, row.ids) for row in actual
    ) == corpus.sort_rows(encode_documents(corpus.make_edge_case_rows()))
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    lengths = [len(row.ids) for row in actual]
    assert [row.n_tokens for row in actual] == lengths
    assert [row.start for row in actual] == [0, *itertools.accumulate(lengths[:-1])]


def test_shards_can_be_read_without_the_index(written):
    def compute_masked_crc(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32

    data = b"".join(path.read_bytes() for path in sorted(written.glob("shards/*.rec")))
    count = offset = 0
    while offset < len(data):
        length, checksum = struct.unpack_from("<QI", data, offset)
        assert checksum == compute_masked_crc(data[offset : offset + 8])
        payload = data[offset + 12 : offset + 12 + length]
        assert struct.unpack_from("<I", data, offset + 12 + length) == (
            compute_masked_crc(payload),
        )
        count, offset = count + 1, offset + 16 + length
    assert count == len(corpus.make_edge_case_rows())


def test_seeded_shuffle_is_deterministic(spark, written):
    unshuffled, shuffled, same_seed, other_seed = (
        records.read_records(spark, str(written), seed, packed=True).collect()
        for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and shuffled != other_seed and shuffled != unshuffled
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_detects_corruption_and_truncation_at_every_offset():
    record = records.encode_record(5, np.array([1, 70_000, 0]))
    assert records.parse_record(record)[1].tolist() == [1, 70_000, 0]
    for offset in range(len(record)):
        # Simulate a truncation and a bit flip at this offset.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.parse_record(corrupted)


def test_ignores_orphan_shards_and_reports_corruption_location(spark, tmp_path):
    rows = list(enumerate(corpus.EDGE_CASE_TEXTS))
    tokenizer_file = "word_bpe_49k.json"
    records.write_records(
        corpus.create_text_df(spark, rows),
        str(tmp_path),
        str(TOKENIZER_DIR / tokenizer_file),
    )
    shard = min(tmp_path.glob("shards/*.rec"))
    # Simulate an orphan file from a failed task attempt, then a truncated shard.
    shard.with_name("000000-lost.rec").write_bytes(b"half a rec")
    actual = records.read_records(spark, str(tmp_path)).collect()
    assert [(row.doc_id, row.ids) for row in actual] == encode_documents(
        rows, tokenizer_file
    )
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{shard.name}, byte"):
        records.read_records(spark, str(tmp_path)).collect()


def test_does_not_overwrite_existing_dataset(spark, written):
    with pytest.raises(InvalidSetting, match="not empty"):
        records.write_records(corpus.create_text_df(spark, [(1, "a")]), str(written))


def test_empty_tables(spark, tmp_path):
    assert bpe.encode(corpus.create_text_df(spark, [])).collect() == []
    assert (
        records.write_records(corpus.create_text_df(spark, []), str(tmp_path)).collect()
        == []
    )
    assert records.read_records(spark, str(tmp_path)).collect() == []
