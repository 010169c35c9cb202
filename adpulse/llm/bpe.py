"""Byte-level BPE of whole corpora, both ways."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.rolling import ragged, text_slices
from adpulse.llm.tokens import WordEncoder, byte_pieces


def encoded(batches: Iterable[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder.shared(model, True)
    for rows, data, bounds in text_slices(batches, "text"):
        ids, at = encoder.encode(data, bounds)
        raw = ids.astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([raw[4 * a:4 * b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())],
            ["doc_id", "ids"])


def decoded(batches: Iterable[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    pieces, bounds = byte_pieces(model)
    lengths = np.diff(bounds)
    for batch in batches:
        texts = []
        for raw in batch.column("ids"):
            ids = np.frombuffer(raw.as_buffer(), "<u4")
            texts.append(pieces[ragged(bounds[ids], lengths[ids])].tobytes().decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids (binary: little-endian unsigned 32-bit token ids) of each
    row's whole text, without special tokens being added.

    ``model`` is the JSON text of a byte-level tokenizer. Words are encoded
    once for each worker and joined back by position. A null or empty text has
    no ids; rows are kept as they are, repeated ones too.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encoded(batches, model), f"doc_id {kind}, ids binary")


def decode(tokens: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and text (UTF-8) of rows that ``encode`` made, by looking up
    each id's piece. Bytes that are not UTF-8 become U+FFFD."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(lambda batches: decoded(batches, model), f"doc_id {kind}, ids binary, text string")


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text). Encodes and decodes in one pass, as
    each pass of its own would hold another Python worker."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(map(str, range(len(byte_pieces(model)[1]) - 1)))
        for batch in decoded(encoded(batches, model), model):
            ids = [np.frombuffer(x.as_buffer(), "<u4").tolist() for x in batch.column("ids")]
            listed = [hashlib.sha256(",".join(map(names.__getitem__, x)).encode()).hexdigest() for x in ids]
            texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(len, ids)), pa.int64()), pa.array(listed), pa.array(texts)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
