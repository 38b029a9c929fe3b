"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits a text into the pieces that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut before they are split.
LONG_TEXT = 1 << 16
#: A single space between two other characters always begins a new piece.
_SAFE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text so that encoding its parts one by one gives the ids of the whole."""
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def _add_column(docs: DataFrame, name: str, source: str, convert) -> DataFrame:
    schema = T.StructType([*(f for f in docs.schema if f.name != name), T.StructField(name, T.BinaryType())])
    columns = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([convert(x) for x in batch.column(source).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), values], names=schema.names)

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, as little-endian unsigned 32-bit integers.

    Strings that look like special tokens are ordinary text.  A null or empty text has no
    ids.  Rows are encoded one by one; an input column named like ``ids`` is replaced.
    """

    def encode(value: str | None) -> bytes:
        encoding = _encoding(rank_file)
        return b"".join(np.array(encoding.encode_ordinary(part), dtype="<u4").tobytes() for part in safe_parts(value or ""))

    return _add_column(docs, ids, text, encode)


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the raw bytes that the ids stand for; they need not be valid UTF-8.  Null ids give no bytes."""

    def decode(value: bytes | None) -> bytes:
        return _encoding(rank_file).decode_bytes(np.frombuffer(value or b"", "<u4").tolist())

    return _add_column(docs, decoded, ids, decode)


def encoded_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ids = encode_texts(docs, rank_file).select("doc_id", "ids")
    return decode_ids(ids, rank_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
