"""Write a corpus as range-coded token ids ordered by ``doc_id``, and read it back.

A dataset is a folder of two Parquet tables, so Spark's commit protocol handles executor loss and any file
system is supported. ``blocks`` has one row per block: ``shard``, ``shard_start`` (token offset within the shard),
``n_tokens`` and ``data``. ``shards`` is written last and maps each ``shard`` to its global offset, ``first_token``.

A block holds whole documents and can be decoded independently. Its ``data`` has this little-endian layout:

    "KWT1", documents (u32), ids (u32), vocabulary size (u32), CRC-32 of the ids as u32 (u32)
    per document: doc_id (i64), whether it has an id (u8), number of ids (u32)
    the range-coded ids
    CRC-32 of all preceding bytes (u32)
"""

from __future__ import annotations

import posixpath
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennelworks.llm import range_coder
from kennelworks.llm.arrays import binary_array, lengths_to_offsets
from kennelworks.llm.corpus import STORAGE_CONF
from kennelworks.llm.tokens import ID_TYPE, TextEncoder, broadcast_encoder
from kennelworks.llm.workers import chunk_slices, map_batches
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.ranking import sort_with_salt
from kennelworks.session import using_settings

# A block ends with the document that brings it to this many tokens. Larger blocks compress better.
TOKENS_PER_BLOCK = 2 * 1024**2

_MAGIC = b"KWT1"
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")
DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_BLOCKS_SCHEMA = "shard int, shard_start long, n_tokens long, data binary"
_SHARDS_SCHEMA = "shard int, first_token long"


class CorruptBlockError(ValueError):
    """Raised when a token block has an invalid magic number or checksum."""


def pack_block(directory: np.ndarray, ids: np.ndarray) -> bytes:
    vocab_size = int(ids.max(initial=0)) + 1
    header = _HEADER.pack(
        _MAGIC,
        len(directory),
        len(ids),
        vocab_size,
        zlib.crc32(ids.astype(ID_TYPE, copy=False)),
    )
    body = header + directory.tobytes() + range_coder.encode(ids, vocab_size)
    return body + _CHECKSUM.pack(zlib.crc32(body))


def unpack_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's directory and token ids, verifying the checksums of the raw bytes and the decoded ids."""
    body = data[: -_CHECKSUM.size]
    checksum = data[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum."
        )
    _, n_documents, n_tokens, vocab_size, ids_checksum = _HEADER.unpack_from(body)
    directory = np.frombuffer(body, DIRECTORY_ENTRY, n_documents, _HEADER.size)
    ids = range_coder.decode(
        body[_HEADER.size + directory.nbytes :], n_tokens, vocab_size
    )
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum.")
    return directory, ids


def _tokenize_into_blocks(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize a shard's documents and yield the directory and token ids of each block."""
    directory = np.empty(0, DIRECTORY_ENTRY)
    ids = np.empty(0, ID_TYPE)
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        entries = np.empty(len(rows), DIRECTORY_ENTRY)
        new_ids, entries["n_tokens"] = encoder.encode(rows["text"], end_id)
        entries["doc_id"], entries["has_id"] = (
            rows["doc_id"].fill_null(0),
            rows["doc_id"].is_valid(),
        )
        directory = np.concatenate([directory, entries])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(directory["n_tokens"])
            n_documents = np.searchsorted(offsets, block_ids)
            yield directory[:n_documents], ids[: offsets[n_documents]]
            directory = directory[n_documents:]
            ids = ids[offsets[n_documents] :]
    if len(directory):
        yield directory, ids


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids to a new dataset in ``folder``.

    A null or empty text encodes to just ``end_id``, and a very long one produces an oversized block. Rows
    with a null ``doc_id`` sort last. Rows with a duplicate ``doc_id`` are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty dataset. An existing dataset is never overwritten.
    """
    if block_ids < 1:
        raise ValueError("A block holds at least one id.")
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        token_offset = 0
        for directory, ids in _tokenize_into_blocks(
            batches, encoder.get(), end_id, block_ids
        ):
            yield {
                "shard_start": [token_offset],
                "n_tokens": [len(ids)],
                "data": [pack_block(directory, ids)],
            }
            token_offset += len(ids)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = sort_with_salt(
        texts, [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    )
    blocks = map_batches(
        sorted_texts, encode_shard, "shard_start long, n_tokens long, data binary"
    )
    # Blocks are large and already compressed, so store them as is and check the page size after every row.
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(16 * 1024**2),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    }
    with using_settings(spark, STORAGE_CONF):
        blocks_with_shard = blocks.select(F.spark_partition_id().alias("shard"), "*")
        blocks_with_shard.write.options(**write_options).parquet(
            posixpath.join(folder, "blocks")
        )

    # The unpartitioned window is safe because its input has only one row per shuffle partition.
    shard_sizes = (
        read_blocks(spark, folder).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    first_token = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", first_token.alias("first_token")).write.parquet(
        posixpath.join(folder, "shards")
    )


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(posixpath.join(folder, "blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Blocks are decoded in parallel. A corrupt block fails the job with `CorruptBlockError`.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, data in zip(batch["start"], batch["data"]):
                directory, ids = unpack_block(data.as_py())
                lengths = directory["n_tokens"].astype(np.int64)
                yield {
                    "doc_id": pa.array(
                        directory["doc_id"].copy(), mask=~directory["has_id"]
                    ),
                    "start": start.as_py() + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": binary_array(lengths, ids),
                }

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(posixpath.join(folder, "shards"))
    blocks = lookup_join(read_blocks(spark, folder), shards, ["shard"])
    blocks_with_offset = blocks.selectExpr("first_token + shard_start AS start", "data")
    return map_batches(
        blocks_with_offset,
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )
