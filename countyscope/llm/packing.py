"""Packing documents into training sequences of balanced attention cost.

Attention within a document costs time that grows with its length and with the
square of its length. A sequence of one long document therefore takes longer
than one of many short ones, and the slowest sequence of a step holds up the
others. Documents are dealt out longest first, each to the sequence with the
lowest cost so far that has room, and are cut where a sequence is full.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from countyscope.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Cost of a piece of n tokens: n + n * n / QUADRATIC_FROM; there both parts are equal.
QUADRATIC_FROM = 1024

# Documents are packed together until they hold this many tokens (4 MB of ids).
WINDOW_TOKENS = 1 << 20
_CACHED_WORDS = 150_000

# How the vocabulary's tokenizer splits words, and the letter by which it writes each byte.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - _PRINTED))}
_BYTE_LETTERS = {c: "".join(_LETTERS[b] for b in chr(c).encode()) for c in range(33, 0x250)}


def word_tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordEncoder(dict):
    """Token ids of words (little-endian 32-bit), each worked out once, for a vocabulary that never joins words.

    Words of printable Latin characters are lower-cased and split here and only their
    parts go through the tokenizer's model, which is several times faster than its whole
    chain of steps. All other words take the whole chain; both give the same ids, so
    parts are kept among the words.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if not _LATIN.fullmatch(word) or "<|" in word:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            low = word.lower()
            if low.isalpha():
                ids = self.get(low) or self._part(low)
            else:
                ids = b"".join([self.get(p) or self._part(p) for p in _PARTS.findall(low)])
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.translate(_BYTE_LETTERS)
        ids = self[part] = _packed([t.id for t in self.model.tokenize(letters)])
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def balance(lengths: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once and leave no gap.

    Sequences have SEQUENCE_TOKENS tokens, but for the rest of the window, which
    goes to sequences of a power of two each: those need no padding either.
    """
    total, size = int(lengths.sum()), SEQUENCE_TOKENS
    sequence = 0
    for doc in np.flatnonzero(lengths >= size):
        for start in range(0, int(lengths[doc]) // size * size, size):
            yield int(doc), start, size, sequence, 0
            sequence += 1
    # Cost so far, sequence, tokens held, tokens it can hold.
    waiting = [(0.0, s, 0, size) for s in range(sequence, total // size)]
    powers = [1 << b for b in reversed(range(size.bit_length())) if total % size >> b & 1]
    last = [(0.0, total // size + i, 0, power) for i, power in enumerate(powers)]
    rest = lengths % size
    for doc in np.argsort(-rest, kind="stable"):
        left = int(rest[doc])
        while left:
            if not waiting:
                waiting, last = last, []
            cost, sequence, held, most = heapq.heappop(waiting)
            taken = min(left, most - held)
            yield int(doc), int(lengths[doc]) - left, taken, sequence, held
            left -= taken
            if held + taken < most:
                cost += taken + taken * taken / QUADRATIC_FROM
                heapq.heappush(waiting, (cost, sequence, held + taken, most))


def _pack_window(ids: list[pa.Array], tokens: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
    doc, start, length, sequence, offset = np.array(list(balance(lengths)), dtype=np.int64).reshape(-1, 5).T
    pieces = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
    columns = {
        "doc_id": pa.concat_arrays(ids).take(pa.array(doc)),
        "start": start,
        "length": length,
        "ids": pa.array(pieces, pa.binary()),
        "doc_tokens": lengths[doc],
        "sequence_id": sequence + first_sequence,
        "offset": offset,
    }
    return pa.RecordBatch.from_pydict(columns), first_sequence + int(sequence.max()) + 1


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack whole documents into sequences of at most SEQUENCE_TOKENS tokens, without padding.

    One row per piece of a document: its id, ``start`` (the document's tokens before
    the piece), ``length``, ``ids`` (binary, little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (where the piece lies in its
    sequence). Every document ends with the token END_OF_DOCUMENT, so a null or empty
    text is that token alone. Documents with the same id are packed as separate ones.
    Other columns are not read; an empty table gives no rows.

    Each task packs the rows that it reads, in windows of WINDOW_TOKENS, so nothing is
    shuffled and a repeated task gives the same sequences.
    """
    with open(vocabulary_path or word_tokenizer_path(), encoding="utf-8") as file:
        vocabulary = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _WordEncoder(vocabulary), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                ids.append(batch.column("doc_id").slice(row, 1))
                tokens.append(encoder.encode(batch.column("text")[row].as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= WINDOW_TOKENS:
                    packed, sequence = _pack_window(ids, tokens, sequence)
                    yield packed
                    ids, tokens, held = [], [], 0
        if tokens:
            yield _pack_window(ids, tokens, sequence)[0]

    schema = StructType(
        [StructField("doc_id", docs.schema[id_col].dataType)]
        + [StructField(c, BinaryType() if c == "ids" else LongType()) for c in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
    )
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in its training sequence, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
