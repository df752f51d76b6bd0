import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quotemill.llm import elias_fano, queries
from quotemill.llm.documents import read_table
from quotemill.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from quotemill.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_tokenizing import reference_token_ids

VOCABULARY = "byte_bpe_50k.json"


def brute_force_tokenize(rows, end_id=2):
    records, start = [], 0
    for doc_id, text in sorted(rows):
        token_ids = np.array([*reference_token_ids(VOCABULARY, text), end_id], "<u4")
        records.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    return records


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=300))
def test_elias_fano_select_returns_every_value(values):
    values.sort()
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence.select([len(values)])


def test_encoded_offsets_use_near_minimal_space():
    lengths = np.random.default_rng(0).integers(1, 2000, 50_000)
    lengths[20_000] = 5_000_000
    end_offsets = np.cumsum(lengths)
    encoded = elias_fano.encode(end_offsets)
    assert 8 * len(encoded) / len(end_offsets) < np.log2(lengths.mean()) + 2.5
    assert (
        elias_fano.EliasFano(encoded).select(np.arange(len(end_offsets))) == end_offsets
    ).all()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(spark, tmp_path, end_id):
    rows = [*enumerate(EDGE_CASE_TEXTS), (-(2**63), "least"), (2**63 - 1, "greatest")]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "no id"), (4, "a")]), "start", "ids"
    )
    output_dir = str(tmp_path / "with space")
    encoder = DocumentEncoder(spark, vocabulary_path(VOCABULARY), end_id)
    write_token_files(docs, output_dir, encoder, shard_text_bytes=10_000)
    (tmp_path / "with space" / "part-0000000-of-a-lost-task.tokens").write_bytes(
        b"half"
    )

    expected = brute_force_tokenize(rows, end_id)
    assert sorted(map(tuple, read_token_files(spark, output_dir).collect())) == expected
    first_shard = read_manifest(spark, output_dir).orderBy("start").first()
    with pa.OSFile(f"{output_dir}/{first_shard.file}") as file:
        assert TokenShard(file)[0].astype("<u4").tobytes() == expected[0][3]


def test_empty_table_is_written_and_not_overwritten(spark, tmp_path):
    encoder = DocumentEncoder(spark, vocabulary_path(VOCABULARY), 2)
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), encoder)


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="cut off"):
        TokenShard(pa.BufferReader(b"\x01\x00" * 100))


def test_job_reports_offsets_lengths_and_checksums(spark, market):
    rows = read_table(spark, market, "documents").select("doc_id", "text").collect()
    expected = [(*row[:3], zlib.crc32(row[3])) for row in brute_force_tokenize(rows)]
    assert sorted(map(tuple, queries.token_files(spark, market).collect())) == expected
