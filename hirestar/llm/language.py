"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram's vector binds
those of its letters, each rotated by its position, by multiplication.  A text's
vector bundles its n-grams by addition, a language's prototype bundles all texts
of that language, and a text belongs to the prototype of the nearest direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirestar.llm.chunks import small_batches
from hirestar.llm.hashing import U64, mix

DIMENSIONS, GRAM = 1024, 3
UNKNOWN = "und"
_BITS = 21  # of a code point
_BLOCK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code point of each letter, 32 for everything else."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the words, with a gap between words, and their counts."""
    found = []
    for at in range(0, len(text), _BLOCK):
        block = text[max(0, at - GRAM + 1):at + _BLOCK]
        codes = _letters()[np.frombuffer(f" {block} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(U64)
        grams = codes[:-2] << U64(2 * _BITS) | codes[1:-1] << U64(_BITS) | codes[2:]
        found.append(grams)
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, U64),) * 2


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """+1 and -1 by hashing the letter and the dimension."""
    words = mix(codes[:, None] * U64(1 << 20) + np.arange(DIMENSIONS // 64, dtype=U64)[None, :])
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The bound vector of each n-gram."""
    out = None
    for place in range(GRAM):
        codes = grams >> U64((GRAM - 1 - place) * _BITS) & U64((1 << _BITS) - 1)
        own, which = np.unique(codes, return_inverse=True)
        turned = np.roll(_letter_vectors(own), GRAM - 1 - place, axis=1)[which]
        out = turned if out is None else out * turned
    return out


def text_vectors(texts: list[str]) -> np.ndarray:
    """The bundled vector of each text; zero if it has no letter."""
    parts = [_grams(t) for t in texts]
    every = np.unique(np.concatenate([p[0] for p in parts])) if parts else np.empty(0, U64)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(every):
        for at in range(0, len(every), 8192):
            some = every[at:at + 8192]
            counts = np.zeros((len(texts), len(some)), np.float32)
            for i, (grams, n) in enumerate(parts):
                a, b = np.searchsorted(grams, [some[0], some[-1] + U64(1)])
                counts[i, np.searchsorted(some, grams[a:b])] = n[a:b]
            out += counts @ gram_vectors(some).astype(np.float32)
    return out


def learn_prototypes(labelled: DataFrame, text_col: str = "text",
                     lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language in ``labelled``, from all its texts.

    Rows without text or language are left out.  Each text counts alike, however
    long it is.  Tasks send one sum per language and dimension, so the driver
    gets as many numbers as there are languages times dimensions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                some = batch.slice(at, 250)
                vectors = _unit(text_vectors(some.column(0).to_pylist()))
                langs = np.array(some.column(1).to_pylist(), object)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0, np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS,
                                              "place": list(range(DIMENSIONS)), "total": total})

    rows = (small_batches(labelled.select(F.col(text_col), F.col(lang_col)).dropna())
            .mapInArrow(run, "lang string, place long, total double")
            .groupBy("lang", "place").agg(F.sum("total").alias("total")).collect())
    out: dict[str, np.ndarray] = {}
    for row in rows:
        out.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["total"]
    return {lang: out[lang] for lang in sorted(out)}


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The nearest language of each document and its cosine.

    Returns the id, ``lang_pred`` and ``score`` (0 to 1).  A text that is null or
    has no letter is ``und`` with score 0.  Of equal cosines the first language
    in the alphabet wins.  Other columns are ignored.
    """
    names = [*prototypes] or [UNKNOWN]
    profiles = _unit(np.array([*prototypes.values()] or np.zeros((1, DIMENSIONS)))).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                some = batch.slice(at, 250)
                vectors = text_vectors([t or "" for t in some.column(1).to_pylist()])
                cosines = _unit(vectors) @ profiles.T
                best, empty = cosines.argmax(1), ~vectors.any(1)
                yield pa.RecordBatch.from_pydict({
                    "id": some.column(0),
                    "lang_pred": [UNKNOWN if e else names[b] for b, e in zip(best, empty)],
                    "score": np.where(empty, 0, np.clip(cosines.max(1), 0, 1)).astype(float)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs.select(F.col(id_col), F.col(text_col)))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
