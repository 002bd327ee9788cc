"""Tests for directly addressable codes (DAC) and lossless token file round trips."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordermill.errors import StorageError
from ordermill.llm import dac, queries
from ordermill.llm.token_files import read_token_files, read_token_at, write_token_files
from ordermill.llm.tokenizing import TextEncoder
from tests.helpers import to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, read_sample_rows


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 7, 63, 64, 65, 505, 512, 513, 5000])
@pytest.mark.parametrize("bits", [1, 16, 32])
def test_dac_decodes_arbitrary_ranges(count, bits):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )
    encoded = dac.encode(ids)
    reader = dac.DacReader(lambda size, offset: encoded[offset : offset + size])
    for start, end in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (40, 2))).tolist(),
    ]:
        assert np.array_equal(reader.read(start, end - start), ids[start:end])
    with pytest.raises(IndexError):
        reader[count]


def test_dac_reads_few_bytes_per_lookup_and_compresses_small_ids():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    encoded, read_sizes = dac.encode(ids), []
    reader = dac.DacReader(
        lambda size, offset: read_sizes.append(size) or encoded[offset : offset + size]
    )
    read_sizes.clear()
    assert reader[int(np.flatnonzero(ids == 50_000)[-1])] == 50_000
    assert sum(read_sizes) < 80 * len(dac.find_optimal_widths(ids)) and len(
        encoded
    ) < len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(8)
    parts = [*"   \n\n\t\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000"]
    parts += [*"'s1.,!Aé—あ🌵\0", "word", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    for batch in (pa.array(texts)[7:], pa.array([""]), pa.array(texts[:50])):
        ids, offsets = encoder.encode(batch)
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_token_ids(batch.to_pylist(), name)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    path = str(tmp_path / "with space")
    write_token_files(
        make_corpus(spark, rows),
        path,
        get_tokenizer_path(),
        end_id=70_000,
        file_tokens=10,
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (row[0], [*ids, 70_000])
        for row, ids in zip(rows, encode_token_ids([row[1] for row in rows]))
    ]
    assert to_sorted_rows((row.doc_id, row.ids) for row in actual) == to_sorted_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
        None,
    ]
    tokens = [token for row in actual for token in row.ids]
    for position in (0, 40_000, len(tokens) - 2):
        assert read_token_at(spark, path, position) == tokens[position]
    with pytest.raises(IndexError):
        read_token_at(spark, path, len(tokens))
    with pytest.raises(StorageError, match="exists"):
        write_token_files(
            make_corpus(spark, rows), path, get_tokenizer_path(), end_id=2
        )


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    write_token_files(
        make_corpus(spark, []), str(tmp_path / "tokens"), get_tokenizer_path(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_query_matches_tokenizer_output(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    expected = []
    start = 0
    for row, ids in zip(rows, encode_token_ids([row[1] for row in rows])):
        expected.append(
            (row[0], start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert to_sorted_rows(queries.token_export(spark, sample_dir)) == expected
