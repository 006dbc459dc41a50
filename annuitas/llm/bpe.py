"""Byte-level BPE encoding and decoding as a reduction over a tree of text parts.

The encoding of a text is put together from those of its halves. Tokens can only differ near the seam:
between a character that isn't white space and a space or line break, the split pattern always ends a
piece, and pieces are encoded on their own. So the join encodes a window around the seam again, which grows on each
side until it ends at such a place; every token outside it stays. Decoding joins the bytes of the halves.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.llm.words import slices

#: Split pattern of the rank files in the tokenizer folder.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts up to this many characters are encoded in one go.
LEAF_CHARS = 16_384
#: The seam's window starts with this many characters on each side.
SEAM_CHARS = 32


class ByteBPE:
    """A vocabulary of byte strings by rank, with encoding and decoding over a tree."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS) -> None:
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.leaf_chars = leaf_chars
        self._encode = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, without special tokens."""
        if len(text) <= self.leaf_chars:
            return self._encode(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Encoding of two neighbouring texts from their own encodings."""
        start = _stable_cut(left, from_end=True)
        end = _stable_cut(right, from_end=False)
        kept_left = len(left_ids) - self._tokens_within(reversed(left_ids), len(left[start:].encode()))
        dropped_right = self._tokens_within(right_ids, len(right[:end].encode()))
        return left_ids[:kept_left] + self._encode(left[start:] + right[:end]) + right_ids[dropped_right:]

    def _tokens_within(self, ids, n_bytes: int) -> int:
        count = 0
        for token in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.tokens[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """Bytes that the ids stand for."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _stable_cut(text: str, from_end: bool) -> int:
    """Place nearest to one end of the text where a piece ends whatever surrounds it, or the other end."""
    size = SEAM_CHARS
    while True:
        part = text[-size:] if from_end else text[:size]
        first = len(text) - len(part) if from_end else 0
        inner = range(len(part) - 1, 0, -1) if from_end else range(1, len(part))
        for k in inner:
            if part[k] in " \n" and not part[k - 1].isspace():
                return first + k
        if len(part) == len(text):
            return 0 if from_end else len(text)
        size *= 2


def read_ranks(folder: str | None = None, file_name: str = RANK_FILE) -> bytes:
    """Content of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as lines:
        return lines.read()


@functools.lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> ByteBPE:
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id and its token ids, as an array.

    Null and empty texts have no tokens. Repeated rows are encoded one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(shared.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [np.array(bpe.encode(text or ""), dtype=np.int32) for text in rows.column("text").to_pylist()]
                first = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(ids)))],
                    names=["id", "ids"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, f"id {docs.schema[id_column].dataType.simpleString()}, ids array<int>")
            .withColumnRenamed("id", id_column))


def decode_ids(encoded: DataFrame, ranks: bytes, ids_column: str = "ids", as_column: str = "decoded") -> DataFrame:
    """The encoded rows with the bytes that their ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(shared.value)
        for batch in batches:
            for rows in slices(batch, ids_column):
                decoded = [bpe.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
                           for ids in rows.column(ids_column)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.binary())],
                                                 names=[*rows.schema.names, as_column])

    return encoded.mapInArrow(decode, encoded.withColumn(as_column, F.lit(b"")).schema)
