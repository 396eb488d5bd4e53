"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a folder with ``shards/*.rec`` and a Parquet table ``index``. A shard is a sequence of
records, each laid out as follows, in little-endian order::

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 doc_id, uint8 has-doc_id flag, uint8 bytes per token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload

The index stores each record's ``file``, ``offset`` and ``length`` in bytes, its ``doc_id`` and
``n_tokens``, and ``start``, its token offset in the dataset. Each task attempt writes its own
file. The index is committed last and references only files from successful attempts, so no renames
are needed and orphaned files from lost executors are never read.
"""

from __future__ import annotations

import itertools
import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tailback.errors import InvalidSetting, TailbackError
from tailback.llm.arrays import (
    to_byte_buffer,
    from_bytes,
    lengths_to_offsets,
    slice_by_size,
    slice_texts_by_bytes,
)
from tailback.llm.scratch import ScratchDir, materialize
from tailback.llm.word_memo import (
    BLOCK_BYTES,
    WordTokenCache,
    cache_per_worker,
    vocabulary_path,
    find_word_boundaries,
)
from tailback.session import get_parallelism
from tailback.sources.files import Folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, n_tokens long, start long"
)
# Limits the size of the per-shard totals table, which is summed in one task and broadcast.
MAX_SHARDS = 1_000_000

_HEADER_FORMAT = "<q?B"
# The standard CRC masking constant, as used by TFRecord and LevelDB.
_MASK_DELTA = 0xA282EAD8


class CorruptRecord(TailbackError):
    """Raised when a record is truncated or fails checksum validation."""


def _masked_checksum(data: bytes | memoryview) -> bytes:
    """Return a CRC-32, rotated and offset to stay reliable on data that itself contains CRCs."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a token sequence as a binary record."""
    bytes_per_id = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_record(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and both checksums, then return its ``doc_id`` and token ids."""
    length, length_checksum = record[:8], record[8:12]
    payload = record[12:-4]
    payload_checksum = record[-4:]
    if length_checksum != _masked_checksum(length):
        raise CorruptRecord("the length does not match its checksum")
    if struct.unpack("<Q", length)[0] != len(payload):
        raise CorruptRecord("the record is not as long as it says")
    if payload_checksum != _masked_checksum(payload):
        raise CorruptRecord("the payload does not match its checksum")
    doc_id, has_id, bytes_per_id = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload[struct.calcsize(_HEADER_FORMAT) :], f"<u{bytes_per_id}"
    )
    return doc_id if has_id else None, token_ids


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)


def _token_sizes(definition: str) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless the tokenizer is per-word byte-level BPE."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    data, offsets = to_byte_buffer(
        pa.array([f"a{token['content']}" for token in added_tokens], pa.string())
    )
    splits_into_words = (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(find_word_boundaries(data, offsets)) == len(offsets)
    )
    is_byte_level_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not (splits_into_words and is_byte_level_bpe):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _load_tokenizer(
    definition: str, sizes: np.ndarray | None, special_as_text: bool
) -> WordTokenCache:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return WordTokenCache(encode, sizes)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    location: str,
    load: Callable[[], WordTokenCache],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a new file and yield index entries with shard-local token offsets."""
    blocks = (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_bytes(batch["text"], BLOCK_BYTES)
    )
    first_block = next(blocks, None)
    if first_block is None:
        return
    tokenize = load()
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    filesystem, folder = _resolve_filesystem(location)
    file_name = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.rec"
    with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
        for block in itertools.chain([first_block], blocks):
            token_ids = tokenize(block["text"])
            sequences = np.split(
                token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:-1]
            )
            records = [
                encode_record(doc_id, np.append(sequence, end_id))
                for doc_id, sequence in zip(block["doc_id"].to_pylist(), sequences)
            ]
            byte_offsets = stream.tell() + lengths_to_offsets(list(map(len, records)))
            token_offsets = tokens_written + lengths_to_offsets(
                token_ids.value_lengths().to_numpy() + 1
            )
            stream.write(b"".join(records))
            tokens_written = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "file": pa.repeat(file_name, len(block)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start": token_offsets[:-1],
                    "shard": np.full(len(block), shard_id),
                }
            )


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, write the records and return their index.

    Records are sorted by ascending ``doc_id`` across shards, with one shard per shuffle partition
    by default. ``folder`` must be new, on a file system that Arrow can access from every executor.
    Special token strings in a text are encoded as special tokens unless ``special_as_text`` is set.

    Every row produces a record, including duplicates. Null ids sort first, and ties are broken by
    text hash. A null or empty text produces only ``end_id``. Other columns are ignored. Empty input
    produces an empty index and no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    shards = get_parallelism(spark) if shards is None else shards
    if not target.is_empty():
        raise InvalidSetting(f"{folder} is not empty")
    if not (0 < shards <= MAX_SHARDS and 0 <= end_id < 1 << 31):
        raise InvalidSetting(
            f"need 1 to {MAX_SHARDS} shards and an end id from 0 to 2**31 - 1"
        )
    definition = Path(vocabulary_path(tokenizer_file, DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )
    tokenizer_args = (definition, _token_sizes(definition), special_as_text)
    load_tokenizer = cache_per_worker(spark, tokenizer_args, _load_tokenizer)
    write_shard = partial(
        _write_shard, location=target.uri, load=load_tokenizer, end_id=end_id
    )

    sort_keys = ("doc_id", xxhash64("text"))
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sorted_texts = texts.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    target.create("shards")
    with ScratchDir(spark, "records") as scratch:
        entries = scratch.store(
            sorted_texts.mapInArrow(write_shard, f"{INDEX_SCHEMA}, shard long")
        )
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        shard_offsets = shard_totals.selectExpr(
            "shard", "sum(ids) OVER (ORDER BY shard) - ids AS before"
        )
        entries_with_offsets = entries.join(broadcast(shard_offsets), "shard")
        index = entries_with_offsets.withColumn("start", expr("start + before")).drop(
            "shard", "before"
        )
        return materialize(index, f"{target.path}/index")


def _fetch_records(
    entries: pa.RecordBatch, location: str
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the record for each index entry, coalescing contiguous records into a single read."""
    filesystem, folder = _resolve_filesystem(location)
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    starts = entries["offset"].to_numpy()
    stops = starts + entries["length"].to_numpy()
    run_boundaries = (
        np.flatnonzero((file_names[1:] != file_names[:-1]) | (starts[1:] != stops[:-1]))
        + 1
    )
    for run_start, run_stop in itertools.pairwise([0, *run_boundaries, len(entries)]):
        base_offset = starts[run_start]
        with filesystem.open_input_file(
            f"{folder}/{file_names[run_start]}"
        ) as shard_file:
            data = memoryview(
                shard_file.read_at(stops[run_stop - 1] - base_offset, base_offset)
            )
        for row in range(run_start, run_stop):
            try:
                yield parse_record(
                    data[starts[row] - base_offset : stops[row] - base_offset]
                )
            except CorruptRecord as error:
                raise CorruptRecord(
                    f"{file_names[row]}, byte {starts[row]}: {error}"
                ) from None


def _read_entries(
    batches: Iterator[pa.RecordBatch], location: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["length"].to_numpy(), BLOCK_BYTES):
            doc_ids, sequences = zip(*_fetch_records(batch[rows], location))
            offsets = lengths_to_offsets(list(map(len, sequences)))
            token_ids = np.concatenate(sequences).astype("<i4")
            ids_column = (
                from_bytes(token_ids, 4 * offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, token_ids)
            )
            columns = [
                pa.array(doc_ids, pa.int64()),
                batch["start"][rows],
                np.diff(offsets),
                ids_column,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_records(
    spark: SparkSession, folder: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read and validate all records, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    Rows are returned in write order, or in a reproducible random order if ``seed`` is set; only the
    index is shuffled. With ``packed``, token ids are returned as binary (little-endian 32-bit
    integers) instead of an array. A corrupt record fails the job, reporting its file and offset.
    """
    source = Folder(spark, folder)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{source.path}/index")
    sort_key = col("start") if seed is None else xxhash64("start", lit(seed))
    entries = index.select("file", "offset", "length", "start")
    sorted_entries = entries.repartitionByRange(
        get_parallelism(spark), sort_key
    ).sortWithinPartitions(sort_key)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return sorted_entries.mapInArrow(
        partial(_read_entries, location=source.uri, packed=packed), schema
    )
