"""Read and write token ids as binary shards with Elias-Fano encoded document offsets.

Each shard stores a ``doc_id`` range in ascending order. All numbers are little-endian:

    token ids   concatenated across documents; 16 bits each if the vocabulary fits, otherwise 32
    boundaries  Elias-Fano: 0, followed by each document's end offset in tokens
    doc ids     Elias-Fano: each doc_id minus the first
    footer      first doc_id, byte sizes of the three sections, bytes per token, and "QMTOKEN1"

Token ids start at byte 0, so a trainer can memory-map them as a flat array. Each boundary takes
about ``2 + log2(mean length)`` bits instead of 64.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from quotemill.llm import elias_fano
from quotemill.llm.batches import (
    sizes_to_bounds,
    run_starts,
    iter_batch_slices,
    to_bytes,
)
from quotemill.llm.documents import get_document_texts
from quotemill.llm.grouping import estimate_partitions
from quotemill.llm.task_files import SharedFolder, attempt_name
from quotemill.llm.tokenizing import DocumentEncoder
from quotemill.llm.word_cache import BATCH_BYTES

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)

_FOOTER = "<qQQQB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"QMTOKEN1"
_READ_BATCH_IDS = 1 << 20


class TokenShard:
    """Random-access reader for one shard. Only its two small indexes are held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("Not a token shard, or one that is cut off")
        first_id, tokens_size, bounds_size, doc_ids_size, self._width, _ = (
            struct.unpack(_FOOTER, footer)
        )
        self._file = file
        self._first_id = np.int64(first_id)
        self._boundaries = elias_fano.EliasFano(file.read_at(bounds_size, tokens_size))
        self._doc_ids = elias_fano.EliasFano(
            file.read_at(doc_ids_size, tokens_size + bounds_size)
        )

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in the shard."""
        return self.ids(*self.offsets([index, index + 1]))

    def doc_ids(self, indices: np.ndarray) -> np.ndarray:
        """Return the ``doc_id`` of each document at ``indices``."""
        return self._doc_ids.select(indices).view(np.int64) + self._first_id

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the shard-relative token offset of each document at ``indices``."""
        return self._boundaries.select(indices).view(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range ``[start, end)``."""
        data = self._file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}")


def _write_shard(
    folder: SharedFolder, encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"{attempt_name()}.tokens"
    width = 2 if encoder.max_id < 1 << 16 else 4
    doc_ids, lengths = [], []
    with folder.create(file_name) as file:
        for batch in chain([first_batch], batches):
            doc_ids.append(np.array(batch["doc_id"]))
            for row_slice in iter_batch_slices(batch["text"], BATCH_BYTES):
                token_ids, bounds = encoder.encode(batch["text"][row_slice])
                file.write(token_ids.astype(f"<u{width}").tobytes())
                lengths.append(np.diff(bounds))
        doc_ids, bounds = np.concatenate(doc_ids), sizes_to_bounds(
            np.concatenate(lengths)
        )
        indexes = elias_fano.encode(bounds), elias_fano.encode(doc_ids - doc_ids[0])
        sizes = bounds[-1] * width, *map(len, indexes)
        file.write(
            b"".join(
                [*indexes, struct.pack(_FOOTER, doc_ids[0], *sizes, width, _MAGIC)]
            )
        )
    yield pa.record_batch(
        {
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": bounds[-1:],
        }
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_text_bytes: int = 32 << 20,
) -> None:
    """Tokenize documents into shards that each cover about ``shard_text_bytes`` of input text.

    Texts are range-partitioned by ``doc_id``, and each task streams its token ids to one shard.
    Fails if ``path`` already has a manifest.

    Null or empty text is stored as a single end token, and documents are never split across shards.
    Rows with a null id are dropped and the rest are deduplicated by id (see
    ``documents.deduplicate_documents``). Other columns are ignored. Empty input produces an empty
    manifest.
    """
    folder = SharedFolder.at(docs.sparkSession, path)
    texts = get_document_texts(docs)
    n_shards = estimate_partitions(texts, octet_length("text") + 16, shard_text_bytes)
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    manifest = sorted_texts.mapInArrow(
        partial(_write_shard, folder, encoder), MANIFEST_SCHEMA
    )
    manifest.write.parquet(folder.manifest)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard, with its global token offset as ``start``."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        SharedFolder.at(spark, path).manifest
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    return manifest.withColumn("start", cumulative_tokens - col("n_tokens"))


def _read_shards(
    folder: SharedFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["file"]) as file:
            shard = TokenShard(file)
            offsets = shard.offsets(np.arange(len(shard) + 1))
            for start, end in pairwise(
                [*run_starts(offsets[:-1] // _READ_BATCH_IDS), len(shard)]
            ):
                bounds = offsets[start : end + 1]
                token_ids = shard.ids(bounds[0], bounds[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(np.arange(start, end)),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_bytes(token_ids, bounds - bounds[0]),
                    }
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, path)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, SharedFolder.at(spark, path)),
        "doc_id long, start long, n_tokens long, ids binary",
    )
