"""Read and write a corpus as a single compressed stream of token ids.

The output directory holds two Parquet tables. Each row of ``segments`` stores consecutive complete
documents: their ids, their token counts, and their tokens as range-coded blocks. ``index`` maps
each segment to its ``start`` offset in the stream. Files and rows are in stream order. Spark
commits both tables, so a lost executor leaves no partial output on any file system.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, monotonically_increasing_id, xxhash64

from furrow.llm.arrays import sizes_to_offsets
from furrow.llm.frames import sort_with_salt
from furrow.llm.range_coder import checksum, decode_blocks, encode_blocks
from furrow.llm.tokenizing import TextEncoder
from furrow.llm.words import chunks
from furrow.operators.joins import join_summary
from furrow.operators.ranking import with_exclusive_cumsum
from furrow.session import limit_arrow_batch_bytes, task_slots
from furrow.sources.scratch import PACKED_ROW_OPTIONS

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BLOCK_IDS = 4096
SEGMENT_BLOCKS = 2048
CHUNK_BYTES = 8 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write to a new directory in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver; by
    default it is loaded from ``$TOKENIZER_DIR``. No special tokens are added.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many blocks as
    needed. Null ids sort first. Ties on id are broken by a hash of the text, and duplicates are
    preserved. Other columns are ignored. Empty input produces an empty stream.
    """
    spark = docs.sparkSession
    id_type = docs.select("doc_id").dtypes[0][1]
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )
    texts_df = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    sorted_df = sort_with_salt(texts_df, task_slots(spark), "doc_id", xxhash64("text"))
    segments_df = sorted_df.mapInArrow(
        partial(
            _segments, shared=tokenizer_broadcast, end_id=end_id, block_ids=block_ids
        ),
        f"n_ids bigint, doc_ids array<{id_type}>, lengths array<bigint>, blocks array<binary>",
    ).withColumn("segment", monotonically_increasing_id())
    # Executors hold several off-heap copies of each batch sent to a Python worker.
    with limit_arrow_batch_bytes(spark, CHUNK_BYTES):
        writer = segments_df.write.options(**PACKED_ROW_OPTIONS)
        writer.parquet(f"{folder}/segments", compression="none")
    sizes_df = spark.read.parquet(f"{folder}/segments").select("segment", "n_ids")
    with_exclusive_cumsum(sizes_df, "n_ids", "start", ["segment"]).write.parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode the token files in ``folder``, verifying checksums. A corrupt block fails the job.

    Returns one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens``
    including the end id, ``ids_crc32`` of the decoded ids as little-endian 32-bit integers, and
    the ``ids`` themselves if ``with_ids`` is set.
    """
    segments_df = spark.read.parquet(f"{folder}/segments")
    index_df = spark.read.parquet(f"{folder}/index").select("segment", "start")
    id_type = segments_df.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    return join_summary(segments_df, index_df, ["segment"]).mapInArrow(
        partial(_decode_documents, with_ids=with_ids),
        schema + ", ids array<int>" * with_ids,
    )


def _segments(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int, block_ids: int
) -> Iterator[pa.RecordBatch]:
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    buffer = _SegmentBuffer(shared.value["encoder"], end_id, block_ids)
    for batch in batches:
        for row_slice in chunks(batch["text"], CHUNK_BYTES):
            buffer.add(batch[row_slice])
            if buffer.n_ids >= SEGMENT_BLOCKS * block_ids:
                yield buffer.flush()
    if buffer.n_ids:
        yield buffer.flush()


class _SegmentBuffer:
    """Buffers a task's tokenized documents until they are flushed as a segment."""

    def __init__(self, encoder: TextEncoder, end_id: int, block_ids: int):
        self._encoder = encoder
        self._end_id = end_id
        self._block_ids = block_ids
        self._doc_ids = []
        self._lengths = []
        self._ids = []
        self.n_ids = 0

    def add(self, rows: pa.RecordBatch) -> None:
        """Tokenize a batch of documents and append them to the buffer."""
        ids, offsets = self._encoder.encode(rows["text"])
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(self._end_id)), copy=False
        )
        # Copy the document ids so they do not keep the whole batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([rows["doc_id"]]))
        self._lengths.append(np.diff(offsets) + 1)
        self._ids.append(np.insert(ids, offsets[1:], self._end_id))
        self.n_ids += len(self._ids[-1])

    def flush(self) -> pa.RecordBatch:
        """Return the buffered documents as one ``segments`` row, and clear the buffer."""
        list_columns = {
            "doc_ids": pa.concat_arrays(self._doc_ids),
            "lengths": np.hstack(self._lengths),
        }
        stream = np.hstack(self._ids)
        block_size = self._block_ids
        self._doc_ids, self._lengths, self._ids, self.n_ids = [], [], [], 0
        pa.default_memory_pool().release_unused()
        list_columns["blocks"] = encode_blocks(
            np.split(stream, range(block_size, len(stream), block_size))
        )
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        return pa.record_batch({"n_ids": [len(stream)], **row})


def _decode_documents(
    batches: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    # Decoding allocates through NumPy, which cannot reuse memory that Arrow pooled while encoding.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for start, *list_scalars in zip(
            *batch.select(["start", "doc_ids", "lengths", "blocks"]).columns
        ):
            doc_ids, lengths, blocks = (scalar.values for scalar in list_scalars)
            stream = np.concatenate(decode_blocks(blocks.to_pylist()))
            offsets = sizes_to_offsets(lengths.to_numpy())
            columns = {
                "doc_id": doc_ids,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": [checksum(ids) for ids in np.split(stream, offsets[1:-1])],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets, stream.view(np.int32)
                )
            yield pa.record_batch(columns)
