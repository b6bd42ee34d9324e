"""Read and write a corpus as a single stream of Simple-8b-encoded token ids.

Parquet is used only as a container, so that Spark commits the files safely on any file system::

    shards/part-*     one row per document, in stream order: doc_id, shard, offset (token offset in the shard),
                      n_tokens, words (little-endian Simple-8b) and blocks (block directory, see simple8b)
    manifest/part-*   one row per shard: shard and shard_start (token offset in the stream); written last
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from lendscope.llm import simple8b
from lendscope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    struct_array,
)
from lendscope.llm.documents import doc_id, split_batches, text, make_text_udf
from lendscope.llm.tokenizer import ENCODER_SLICE_BYTES, EncodedBatch, broadcast_encoder
from lendscope.operators.joins import join_lookup
from lendscope.operators.ordered import ROWS_PER_BLOCK, with_block_window_columns

IDS_PER_BLOCK = 1024

_SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, words binary, "
    "blocks array<struct<word_offset: long, n_words: long, n_ids: long, limit: long>>"
)
_MANIFEST_SCHEMA = "shard int, shard_start long"


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize each text, append ``end_id``, and write the stream to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Rows are not deduplicated. Rows with the same id are ordered by
    text hash, and null ids sort last. Other columns are not stored.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must be an unsigned 32-bit integer")
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_written = 0
        for batch in split_batches(batches, ENCODER_SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            with_eos = EncodedBatch(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            position_cols = {
                "shard": np.full(len(batch), shard, np.int32),
                "offset": n_written + with_eos.offsets[:-1],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **position_cols,
                    **_pack_documents(with_eos),
                }
            )
            n_written += len(with_eos.ids)

    # Identical rows can go in any order; the input partition id salts the sort key so that many copies cause no skew.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "split"]
    sorted_docs = docs.select(
        doc_id(), text(), spark_partition_id().alias("split")
    ).orderBy(*sort_keys)
    sorted_docs.mapInArrow(encode_shard, _SHARD_SCHEMA).write.parquet(f"{path}/shards")

    shard_sizes = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    blocks = shard_sizes.withColumn("block", expr(f"shard DIV {ROWS_PER_BLOCK}"))
    shard_ends = with_block_window_columns(
        blocks, [], ["shard"], {"shard_end": col("n_tokens")}
    )
    shard_ends.selectExpr("shard", "shard_end - n_tokens AS shard_start").write.parquet(
        f"{path}/manifest"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and token ids in two formats.

    ``ids`` is an array, and ``id_bytes`` holds the same ids as little-endian unsigned 32-bit integers. Each format
    is decoded only if selected. An incomplete write has no manifest and cannot be read.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def decode_to_lists(words: pa.Array, blocks: pa.Array) -> pa.Array:
        ids, offsets = _unpack_documents(words, blocks)
        return list_array(ids.astype(np.int64), offsets)

    def decode_to_bytes(words: pa.Array, blocks: pa.Array) -> pa.Array:
        ids, offsets = _unpack_documents(words, blocks)
        return binary_array(ids.astype("<u4", copy=False), offsets)

    return join_lookup(
        _read_shards(spark, path), manifest, ["shard"], spread_by=["offset"]
    ).select(
        "doc_id",
        (col("shard_start") + col("offset")).alias("start"),
        "n_tokens",
        make_text_udf(decode_to_lists, "array<long>")("words", "blocks").alias("ids"),
        make_text_udf(decode_to_bytes, "binary")("words", "blocks").alias("id_bytes"),
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _pack_documents(encoded: EncodedBatch) -> dict[str, pa.Array]:
    """Build the ``n_tokens``, ``words`` and ``blocks`` columns. Each document must have at least one token."""
    n_tokens = np.diff(encoded.offsets)
    block_offsets = lengths_to_offsets(-(-n_tokens // IDS_PER_BLOCK))
    n_ids = np.full(block_offsets[-1], IDS_PER_BLOCK)
    n_ids[block_offsets[1:] - 1] = (n_tokens - 1) % IDS_PER_BLOCK + 1

    words, blocks = simple8b.pack(encoded.ids, n_ids)
    word_offsets = np.append(blocks.word_offset, len(words))[block_offsets]
    blocks = blocks._replace(
        word_offset=blocks.word_offset
        - word_offsets[offsets_to_segment_ids(block_offsets)]
    )
    return {
        "n_tokens": pa.array(n_tokens),
        "words": binary_array(words.astype("<u8", copy=False), word_offsets),
        "blocks": list_array(struct_array(**blocks._asdict()), block_offsets),
    }


def _unpack_documents(words: pa.Array, directories: pa.Array) -> EncodedBatch:
    data, byte_offsets = to_bytes_and_offsets(words)
    block_offsets = lengths_to_offsets(directories.value_lengths().to_numpy())
    blocks = simple8b.BlockDirectory(
        *(field.to_numpy() for field in directories.flatten().flatten())
    )
    blocks = blocks._replace(
        word_offset=blocks.word_offset
        + byte_offsets[offsets_to_segment_ids(block_offsets)] // 8
    )
    return EncodedBatch(
        simple8b.unpack(data.view("<u8"), blocks),
        lengths_to_offsets(segment_sums(blocks.n_ids, block_offsets)),
    )
