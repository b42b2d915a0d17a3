"""Packing of documents into training sequences along a space-filling curve.

Each document's set of tokens, hashed to a random direction per token, is
projected to a few dimensions.  The Hilbert curve through that space visits
similar documents one after another, so sorting by the place on the curve and
cutting the stream into sequences gives sequences of related text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from hirestar.llm.chunks import small_batches
from hirestar.operators.stage import Stager

DIMENSIONS, BITS = 4, 12
_TOKENS_PER_TASK = 8_000_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of whole-numbered points (one per row, below 2**bits) on the
    Hilbert curve through their space.

    From the highest bit down, the bit of each coordinate decides how the cube
    around the point is turned; the turned bits, as a Gray code, are the key.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            turn = (x[i] & bit) != 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(turn, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
    key, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            parity ^= (row >> level) & 1
            key = key << 1 | parity
    return key


class _Words(dict):
    """Token ids of words as packed numbers, computed on first use.

    Most new words are known ones with a comma or capital letters, or plain
    words.  Where the tokenizer treats those as one would think, which is tried
    out first, they don't go through all its steps.
    """

    def __init__(self, path: str, kind: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_file(path), kind
        self.plain = self._pieces("word") == ["word"]
        self.folds = self._pieces("WoRD") == self._pieces("word")
        self.splits = all(self._pieces(f"word{mark}") == ["word", mark] for mark in ",.")

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, word: bytes) -> bytes:
        start = word[:-1]
        if self.splits and word[-1:] in (b",", b".") and start.isalpha():
            return self[start] + self[word[-1:]]
        if self.folds and word.isalpha() and not word.islower():
            return self[word.lower()]
        text = word.decode("utf-8", "replace")
        pieces = [text] if self.plain and word.isalpha() else self._pieces(text)
        self[word] = ids = np.array([t.id for piece in pieces
                                     for t in self.tokenizer.model.tokenize(piece)],
                                    self.kind).tobytes()
        return ids

    def forget(self, most: int = 1_000_000) -> None:
        """Start anew when too many words are kept."""
        if len(self) > most:
            self.clear()


@lru_cache(maxsize=1)
def _words(path: str, kind: str) -> _Words:
    """The words that this worker process has met, in whichever task."""
    return _Words(path, kind)


def _tokens(docs: DataFrame, tokenizer: str, end_id: int, kind: str, size: int) -> DataFrame:
    """``id, n, tokens, curve`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer, kind)
        random = np.random.default_rng(5)
        directions = random.standard_normal((size, DIMENSIONS)).astype(np.float32)
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            packed, places = [], np.zeros((batch.num_rows, DIMENSIONS))
            for i, text in enumerate(batch.column(1)):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                packed.append(ids)
                own = np.unique(np.frombuffer(ids, kind))
                places[i] = directions[own].sum(0) / math.sqrt(len(own))
                words.forget()
            cells = np.clip((places + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1)
            width = np.dtype(kind).itemsize
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(p) // width for p in packed], pa.int64()),
                pa.array([pa.compress(p, codec="zstd", asbytes=True) for p in packed], pa.binary()),
                pa.array(hilbert_keys(cells, BITS))], ["id", "n", "tokens", "curve"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n long, tokens binary, curve long"
    return small_batches(docs).mapInArrow(run, schema)


def _sizes(tail: int, length: int) -> list[int]:
    """Powers of two that add up to the last tokens, largest first."""
    return [1 << b for b in range(length.bit_length(), -1, -1) if tail >> b & 1]


def pack_along_curve(docs: DataFrame, length: int = 2048, tokenizer: str | None = None,
                     end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens.

    ``tokenizer`` is a file of the tokenizers library whose tokens never span
    white space; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    Every document ends with ``end_id``.  Documents are cut wherever a sequence
    is full.  The last tokens of each partition make sequences whose lengths are
    powers of two, so no sequence has padding.

    Returns one row per piece: the id, ``start`` (tokens of the document before
    it), ``length``, ``tokens`` (packed unsigned 32-bit numbers, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is ``end_id`` alone.  Other columns are ignored.
    """
    from tokenizers import Tokenizer

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = max(Tokenizer.from_file(path).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    placed = Stager(docs.sparkSession)(_tokens(source, path, end_id, kind, size), "tokens")
    total = placed.agg(F.sum("n")).first()[0] or 0
    ordered = (placed.repartitionByRange(math.ceil(total / _TOKENS_PER_TASK) or 1, "curve", "id")
               .sortWithinPartitions("curve", "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, fill = TaskContext.get().partitionId() << 32, 0
        held: list[tuple] = []  # pieces of the sequence that is being filled
        rows: list[tuple] = []

        def flush():
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            types = [batch.column(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                     pa.int64(), pa.int64()]
            for key, n, packed in zip(*(batch.column(c).to_pylist() for c in range(3))):
                raw = pa.decompress(packed, n * np.dtype(kind).itemsize, codec="zstd")
                ids, at = np.frombuffer(raw, kind).astype("<u4"), 0
                while at < n:
                    take = min(n - at, length - fill)
                    held.append((key, at, take, ids[at:at + take].tobytes(), n, sequence, fill))
                    at, fill = at + take, fill + take
                    if fill == length:
                        rows += held
                        held, sequence, fill = [], sequence + 1, 0
                if len(rows) >= 1000:
                    yield flush()
        for size in _sizes(fill, length):  # cut the rest anew
            fill = 0
            while fill < size:
                key, at, have, ids, n, _, _ = held.pop(0)
                take = min(have, size - fill)
                rows.append((key, at, take, ids[:4 * take], n, sequence, fill))
                if take < have:
                    held.insert(0, (key, at + take, have - take, ids[4 * take:], n, 0, 0))
                fill += take
            sequence += 1
        if rows:
            yield flush()

    names = [id_col, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    schema = (f"{id_col} {docs.schema[id_col].dataType.simpleString()}, start long, length long, "
              "tokens binary, doc_tokens long, sequence_id long, offset long")
    return ordered.select("id", "n", "tokens").mapInArrow(run, schema)
