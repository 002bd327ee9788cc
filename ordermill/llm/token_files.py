"""Store a corpus as binary files of token ids, with random access to any token for training.

A dataset is a folder of ``.dac`` files and a Parquet ``manifest`` of file, start, n_tokens and n_documents. Tasks
write each file under a hidden temporary name and then rename it, so a retry overwrites the same file. The manifest
is written last, so a folder without one is not a valid dataset. The file layout is little-endian:

    8-byte ``MAGIC``, u64 document count, u64 count of documents with a non-null doc_id (stored first)
    an i64 doc_id per document, then a u64 token offset per document and a final end offset
    the token ids as directly addressable codes (see ``dac``)
"""

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import StorageError
from ordermill.llm import dac
from ordermill.llm.arrays import (
    list_array,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)
from ordermill.llm.corpus import documents, materialize
from ordermill.llm.tokenizing import TextEncoder
from ordermill.operators.ranking import with_running_totals
from ordermill.session import get_shuffle_partitions
from ordermill.sources.folders import Folder

MAGIC = b"TOKDAC01"
TOKENS_PER_READ = 1 << 20
_HEADER_FORMAT = "<8sQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class TokenFile:
    """Reader for one open token file. ``ids[i]`` and ``ids.read(start, count)`` read only the bytes they need."""

    def __init__(self, file: pa.NativeFile):
        magic, self._count, self._identified = struct.unpack(
            _HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0)
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._file = file
        codes_offset = _HEADER_BYTES + 8 * (2 * self._count + 1)
        self.ids = dac.DacReader(
            lambda size, offset: file.read_at(size, codes_offset + offset)
        )

    @cached_property
    def doc_ids(self) -> pa.Array:
        ids = np.frombuffer(self._file.read_at(8 * self._count, _HEADER_BYTES), "<i8")
        return pa.array(ids, mask=np.arange(self._count) >= self._identified)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The starting token offset of each document in this file, followed by the final end offset."""
        return np.frombuffer(
            self._file.read_at(8 * (self._count + 1), _HEADER_BYTES + 8 * self._count),
            "<i8",
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new folder in ascending doc_id order.

    Null doc_ids sort last, ties are broken by a hash of the text, and duplicate rows are all written. A null or
    empty text produces only ``end_id``. A file is closed after the batch that brings it to ``file_tokens`` or more,
    so no text is split across files. Empty input produces an empty manifest. PyArrow must be able to open ``path``
    from the executors.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise StorageError(f"{path} already exists")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    uri = folder.create().arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task is allocated one core, regardless of how many the machine has.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        fs, root = FileSystem.from_uri(uri)
        for file_idx, parts in enumerate(
            _encode_files(batches, TextEncoder(tokenizer_json), end_id, file_tokens)
        ):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}.dac"
            tmp_path = f"{root}/_{uuid4().hex}"
            with fs.open_output_stream(tmp_path) as stream:
                file_stats = _write_file(stream, *zip(*parts))
            fs.move(tmp_path, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"file": name, **file_stats}])

    # row_no only breaks ties between duplicate rows, so they can be spread across range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_hash"), F.asc("row_no")]
    texts_df = documents(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "row_no": F.monotonically_increasing_id()}
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    files_df = materialize(
        sorted_df.mapInArrow(
            write_partition, "file STRING, n_tokens BIGINT, n_documents BIGINT"
        )
    )
    offsets_df = with_running_totals(files_df, [F.asc("file")], {"end": "n_tokens"})
    manifest = offsets_df.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_documents"
    )
    manifest.write.parquet((folder / "manifest").path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens, ids_crc32 and optionally ids.

    The checksum covers the decoded ids as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path)
    uri = folder.arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{root}/{entry['file']}") as file:
                    yield from _read_documents(
                        TokenFile(file), entry["start"], with_ids
                    )

    manifest = spark.read.parquet((folder / "manifest").path).repartition(
        get_shuffle_partitions(spark), "file"
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return manifest.mapInArrow(
        read_partition, f"{schema}, ids ARRAY<BIGINT>" if with_ids else schema
    )


def read_token_at(spark: SparkSession, path: str, position: int) -> int:
    """Return the token id at a global position in the dataset."""
    folder = Folder(spark, path)
    manifest = spark.read.parquet((folder / "manifest").path)
    entry = manifest.where(
        f"start <= {position} AND {position} < start + n_tokens"
    ).first()
    if entry is None:
        raise IndexError(f"{path} has no token {position}")
    fs, root = FileSystem.from_uri(folder.arrow_uri)
    with fs.open_input_file(f"{root}/{entry.file}") as file:
        return TokenFile(file).ids[position - entry.start]


def _encode_files(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize the batches and yield one list of (doc_ids, lengths, ids) slices per output file."""
    parts, n_tokens = [], 0
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        parts.append(
            (batch["doc_id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id))
        )
        n_tokens += len(ids) + len(batch)
        if n_tokens >= file_tokens:
            yield parts
            parts, n_tokens = [], 0
    if parts:
        yield parts


def _write_file(
    stream: pa.NativeFile, doc_ids: tuple, lengths: tuple, ids: tuple
) -> dict[str, int]:
    doc_ids = pa.concat_arrays(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    stream.write(
        struct.pack(
            _HEADER_FORMAT, MAGIC, len(doc_ids), len(doc_ids) - doc_ids.null_count
        )
    )
    stream.write(
        np.concatenate([doc_ids.fill_null(0).to_numpy(), offsets])
        .astype("<i8")
        .tobytes()
    )
    stream.write(dac.encode(np.concatenate(ids)))
    return {"n_tokens": int(offsets[-1]), "n_documents": len(doc_ids)}


def _read_documents(
    file: TokenFile, file_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for doc_start, doc_end in pairwise(
        [*find_run_starts(file.offsets[:-1] // TOKENS_PER_READ), len(file.doc_ids)]
    ):
        base_offset = int(file.offsets[doc_start])
        offsets = file.offsets[doc_start : doc_end + 1] - base_offset
        ids = file.ids.read(base_offset, int(offsets[-1])).astype("<u4", copy=False)
        columns = {
            "doc_id": file.doc_ids[doc_start:doc_end],
            "start": file_start + base_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
            ],
        }
        yield pa.record_batch(
            columns | {"ids": list_array(offsets, ids.astype(np.int64))}
            if with_ids
            else columns
        )
