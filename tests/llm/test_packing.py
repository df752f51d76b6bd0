import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.llm import queries
from quotemill.llm.documents import read_table
from quotemill.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    min_sequences_needed,
)
from quotemill.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_tokenizing import reference_token_ids

VOCABULARY = "word_bpe_49k.json"


def make_pieces_df(spark, lengths):
    schema = schemas.record(doc_id=schemas.LONG, piece=schemas.INT, length=schemas.LONG)
    return create_local_df(
        spark, schema, [(i, 0, length) for i, length in enumerate(lengths)]
    )


def brute_force_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(VOCABULARY, text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len(sequences)


def test_best_fit_picks_smallest_gap_and_breaks_ties_by_rank(spark):
    packed = pack_best_fit(
        make_pieces_df(spark, [80, 70, 60, 20, 20, 35]), capacity=100
    ).collect()
    seq_by_doc = {row.doc_id: row.sequence_id for row in packed}
    assert count_sequences(packed, 100) == 3
    assert (seq_by_doc[3], seq_by_doc[4], seq_by_doc[5]) == (
        seq_by_doc[0],
        seq_by_doc[1],
        seq_by_doc[2],
    )


@pytest.mark.parametrize("length, expected", [(1, 30), (34, 1500), (100, 3000)])
def test_equal_length_pieces_pack_optimally(spark, length, expected):
    packed = pack_best_fit(
        make_pieces_df(spark, [length] * 3000), capacity=100
    ).collect()
    assert (len(packed), count_sequences(packed, 100)) == (3000, expected)


def test_small_pieces_fill_gaps_in_existing_sequences(spark):
    packed = pack_best_fit(make_pieces_df(spark, [2049] * 3000 + [1] * 5000)).collect()
    assert (len(packed), count_sequences(packed, 4096)) == (8000, 3000)


def test_packing_is_independent_of_partitioning(spark):
    lengths = random.Random(0).choices(range(1, 65), k=2000)
    pieces = make_pieces_df(spark, lengths)
    packed = sorted(pack_best_fit(pieces.repartition(7), capacity=64).collect())
    assert packed == sorted(pack_best_fit(pieces.coalesce(1), capacity=64).collect())
    assert count_sequences(packed, 64) <= 1.02 * sum(lengths) / 64


def test_lower_bound_uses_piece_count_and_total_length():
    assert min_sequences_needed(Counter({34: 10}), Counter(), 100) == 5
    assert min_sequences_needed(Counter({34: 10}), Counter({70: 2, 33: 50}), 100) == 3
    assert min_sequences_needed(Counter({90: 2, 20: 10}), Counter(), 100) == 4


def test_assembles_sequences_from_edge_case_rows(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "no id"), (4, "a")]), "piece", "offset"
    )
    encoder = DocumentEncoder(spark, vocabulary_path(VOCABULARY), end_id=1)
    packed = pack_best_fit(chunk_documents(docs, encoder, capacity=512), capacity=512)
    assert sorted(row[:5] for row in packed.collect()) == list(
        brute_force_pieces(rows, 512)
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in packed.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="holds 10"):
        pack_best_fit(make_pieces_df(spark, [11]), capacity=10)


def test_job_packs_within_one_sequence_of_lower_bound(spark, market):
    rows = sorted(
        read_table(spark, market, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in brute_force_pieces(rows, 4096)
    ]
    packed = queries.packed_sequences(spark, market).collect()
    assert sorted(row[:5] for row in packed) == expected
    assert (
        count_sequences(packed, 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )
