"""Byte-level BPE token ids for whole texts, and the way back from ids to bytes.

The rank file is read once where the job is started and broadcast (its size is that of the
vocabulary), so workers need no access to its path.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How the vocabulary's authors cut a text into pieces that are merged separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The Unicode White_Space characters, which is what \s means in the pattern above.
WHITE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# No piece runs from a visible character into white space, so texts may be cut there.
_SAFE_CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
# The pattern's engine overflows its stack on very long white space; such runs are taken out first.
_LONG_WHITE = re.compile(f"[{WHITE}]{{10000,}}")
PART_CHARS = 100_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text into parts whose pieces together are the pieces of the whole.

    Yields each part and whether it is a single piece: a long run of white space up to, but not
    including, the character that the pattern leaves for what follows it.
    """
    start = 0
    for run in [*_LONG_WHITE.finditer(text), None]:
        stop = run.start() if run else len(text)
        while stop - start > part_chars and (cut := _SAFE_CUT.search(text, start + part_chars, stop)):
            yield text[start:cut.start()], False
            start = cut.start()
        if start < stop:
            yield text[start:stop], False
        if run:
            start = run.end() - (run.end() < len(text))
            yield text[stop:start], True


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= 10_000:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for part, single in safe_parts(text):
        ids += encoding._encode_single_piece(part) if single else encoding.encode_ordinary(part)
    return ids


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, one row per input row: the id column, ``n_tokens`` and
    ``ids``, the token ids packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens. Repeated rows are encoded each. Special
    tokens' strings are ordinary text. Other input columns are left out.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoding = _encoding(ranks.value)
        for batch in batches:
            # Each text is packed at once: as Python numbers, a batch's ids take ten times the memory.
            packed = [np.array(encode_text(encoding, text.as_py() or ""), dtype="<u4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in packed], pa.int64()), pa.array(packed, pa.binary())],
                names=[id_col, "n_tokens", "ids"],
            )

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, rank_file: str, ids_col: str = "ids",
                  out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``: the raw bytes that the packed token ids stand for (null ids: no bytes).

    The bytes are not forced into text, since a cut token sequence may end inside a character.
    """
    with open(rank_file, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())
    at = tokens.columns.index(ids_col)

    def decode(batches):
        encoding = _encoding(ranks.value)
        for batch in batches:
            raw = [encoding.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())],
                                             names=[*batch.schema.names, out_col])

    schema = T.StructType([*tokens.schema.fields, T.StructField(out_col, T.BinaryType())])
    return tokens.mapInArrow(decode, schema)
