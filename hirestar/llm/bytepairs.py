"""Byte-pair encoding and decoding with a queue of merge ranks.

A text is split into short pieces, and in each piece the neighbouring parts of
the lowest rank are merged until none is left.  The queue keeps a bucket of
positions for every rank and a bitmap, in levels, of the buckets that hold any.
The next rank is the first bit set, so a piece of a million bytes takes about a
million steps, where searching the piece for each merge would take the square.
Pieces don't affect each other, so one queue serves many short ones together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirestar.llm.chunks import small_batches

#: Contractions, words, numbers, other signs, and white space.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class RankQueue(dict):
    """Buckets of positions by merge rank, each a list of arrays."""

    WIDTH = 10  # each bitmap covers 2**10 ranks, or 2**10 such bitmaps

    def __init__(self):
        super().__init__()
        self.top, self.words = 0, [0] * (1 << self.WIDTH)

    def __missing__(self, rank: int) -> list[np.ndarray]:
        word = rank >> self.WIDTH
        self.words[word] |= 1 << (rank & (1 << self.WIDTH) - 1)
        self.top |= 1 << word
        bucket = self[rank] = []
        return bucket

    def take(self) -> tuple[int, np.ndarray]:
        """Remove the bucket of the lowest rank; positions come in order, each once."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << self.WIDTH | (bits & -bits).bit_length() - 1
        self.words[word] = bits & bits - 1
        if not self.words[word]:
            self.top &= self.top - 1
        bucket = np.concatenate(self.pop(rank))
        bucket.sort()
        return rank, bucket[np.append(True, bucket[1:] != bucket[:-1])]

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put each position into the bucket of its rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        cuts = [*starts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), cuts, cuts[1:]):
            self[rank].append(positions[start:end])


def _without_overlaps(places: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of places in a row that each overlap the next, every other one, from the first."""
    number = np.arange(len(places))
    begins = np.append(True, following[:-1] != places[1:])
    return places[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]


class Vocabulary:
    """Tokens by rank, and the ranks that neighbouring tokens merge to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:cut]] << 20 | ranks[token[cut:]], rank)
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (1 << 62, -1)], np.int64).T.copy()

    def look(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two neighbours, -1 for those that don't merge."""
        wanted = left << 20 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as packed 32-bit numbers."""
        whole = [self.ranks.get(piece) for piece in pieces]
        parts = [piece for piece, rank in zip(pieces, whole) if rank is None]
        found = self._merge(parts)
        if found is None:
            found = [self._merge([piece], single=True)[0] for piece in parts]
        merged = iter(found)
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _merge(self, pieces: list[bytes], single: bool = False) -> list[bytes] | None:
        """Merge all places of the lowest rank at once, or only the first one.

        In a trained vocabulary a merge never makes room for one of a lower
        rank.  Where it does, the other places of its rank would have had to
        wait: then there is no result, and ``single`` gives the right one.
        """
        text = np.frombuffer(b"\0" + b"".join(piece + b"\0" for piece in pieces), np.uint8)
        gaps = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
        tokens = self.letters[text]
        tokens[gaps] = -1  # stands between pieces and merges with nothing
        after, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
        wanted = np.append(self.look(tokens[:-1], tokens[1:]), -1)  # the rank of each part with the next
        queue, places = RankQueue(), np.flatnonzero(wanted >= 0)
        queue.add(wanted[places], places)
        while queue:
            rank, places = queue.take()
            places = places[wanted[places] == rank]  # else one of the two has been merged since
            if not len(places):
                continue
            if single:
                queue.add(np.full(len(places) - 1, rank), places[1:])
                places = places[:1]
            places = _without_overlaps(places, after[places])
            gone = after[places]
            following = after[gone]
            after[places], before[following] = following, places
            tokens[places], tokens[gone], wanted[gone] = rank, -1, -1
            changed = np.concatenate((places, before[places]))
            ranks = wanted[changed] = self.look(tokens[changed], tokens[after[changed]])
            open_ = ranks >= 0
            if not single and (ranks[open_] < rank).any():
                return None
            queue.add(ranks[open_], changed[open_])
        left = tokens >= 0
        cuts = (np.cumsum(left)[gaps] * 4).tolist()
        packed = tokens[left].astype(np.int32).tobytes()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Pieces(dict):
    """Packed token ids of the pieces that this worker process has met."""

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary = Vocabulary(load_ranks(path))

    def encode(self, texts: list[list[str]], most_kept: int) -> list[bytes]:
        """Packed token ids of texts that are given as lists of pieces."""
        new = list(set(chain.from_iterable(texts)).difference(self))
        self.update(zip(new, self.vocabulary.merge([p.encode("utf-8", "surrogatepass") for p in new])))
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        if len(self) > most_kept:
            self.clear()
        for piece in new:
            if len(piece) >= 64:
                self.pop(piece, None)
        return packed


@lru_cache(maxsize=1)
def _pieces(path: str) -> _Pieces:
    return _Pieces(path)


def _by_length(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts, up to ``most`` characters or a single longer text
    together, and the place of the first."""
    first, some, size = 0, [], 0
    for at, text in enumerate(texts):
        text = text.as_py() or ""
        if some and size + len(text) > most:
            yield first, some
            first, some, size = at, [], 0
        some.append(text)
        size += len(text)
    if some:
        yield first, some


def _path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN,
                 id_col: str = "doc_id", text_col: str = "text", most_kept: int = 800_000) -> DataFrame:
    """Encode whole texts: the id and ``tokens``, an array of token ids.

    ``ranks`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    TOKENIZER_DIR.  Special tokens have no meaning.  A null or empty text has no
    tokens.  Each worker remembers up to ``most_kept`` different pieces, which
    saves time and changes no result.  Other columns are ignored.
    """
    path = _path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, pieces = regex.compile(pattern), _pieces(path)
        for batch in batches:
            for at, texts in _by_length(batch.column(1)):
                packed = pieces.encode([split.findall(text) for text in texts], most_kept)
                cuts = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(cuts, np.frombuffer(b"".join(packed), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), tokens],
                                                 [id_col, "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs.select(F.col(id_col), F.col(text_col)))
            .mapInArrow(run, f"{id_col} {kind}, tokens array<int>"))


def decode_tokens(encoded: DataFrame, ranks: str | None = None, keep: list[str] | None = None,
                  tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes of each row's token ids, to the columns ``keep``
    (all by default).  Null ids give no bytes."""
    path, names = _path(ranks), keep or encoded.columns
    source = encoded.select(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in load_ranks(path).items()}
        for batch in batches:
            lists = batch.column(names.index(tokens_col))
            texts = [b"".join(map(table.__getitem__, t.values.to_numpy().tolist())) if t.is_valid
                     else b"" for t in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*names, "decoded"])

    schema = source.withColumn("decoded", F.lit(None).cast("binary")).schema
    return source.mapInArrow(run, schema)
