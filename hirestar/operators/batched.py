"""Score texts with a user-supplied model in small batches on the executors.

``enrich_batched`` keeps every input row.  The model is built once per task
(``scorer_factory()``), called on batches of ``batch_size`` texts, and a
failing batch is retried one text at a time so that one bad document fails
alone.  NULL text is scored as ``''``.  Failures land in ``error``; results
of failed rows are NULL.  Arrow batches carry the data between the JVM and
Python.
"""

from __future__ import annotations

from collections.abc import Callable

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Functions here run inside Python tasks; ship them by value so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def enrich_batched(df: DataFrame, text_col: str, scorer_factory: Callable,
                   result_schema: str, batch_size: int = 5,
                   skip_all_empty: bool = False) -> DataFrame:
    """Add the scorer's result columns and an ``error`` column.

    ``scorer_factory()`` returns a callable mapping a list of texts to a list
    of result tuples (one per text, matching ``result_schema``) or raising.
    With ``skip_all_empty`` a batch whose texts are all empty is not sent
    and its rows get NULL results.
    """
    in_cols = df.columns
    result_fields = [f.strip().split()[0] for f in result_schema.split(",")]
    out_schema = df.select(*in_cols).schema.simpleString()[len("struct<"):-1]
    out_schema = ", ".join([out_schema, result_schema, "error string"])

    def run(batches):
        import pandas as pd

        scorer = scorer_factory()
        for pdf in batches:
            texts = ["" if t is None else str(t) for t in pdf[text_col].tolist()]
            results: list = [None] * len(texts)
            errors: list = [None] * len(texts)
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                if skip_all_empty and all(t == "" for t in chunk):
                    continue
                try:
                    got = list(scorer(chunk))
                    if len(got) != len(chunk):
                        raise ValueError("scorer returned a wrong number of results")
                    results[start:start + len(chunk)] = got
                except Exception as batch_error:
                    for i, text in enumerate(chunk):
                        try:
                            results[start + i] = list(scorer([text]))[0]
                        except Exception as doc_error:
                            errors[start + i] = f"{type(doc_error).__name__}: {doc_error}"
                    if all(errors[start + i] for i in range(len(chunk))):
                        for i in range(len(chunk)):
                            errors[start + i] = f"batch failed: {batch_error}"
            out = pdf.copy()
            for j, name in enumerate(result_fields):
                out[name] = [None if r is None else r[j] for r in results]
            out["error"] = errors
            yield out

    return df.mapInPandas(run, out_schema)


class LexiconScorer:
    """A small tone model: share of positive and negative lexicon words.

    Used as the default model for batched scoring; any callable with the same
    shape (list of texts to list of tuples) can replace it.
    """

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __call__(self, texts: list[str]) -> list[tuple]:
        import re

        out = []
        for text in texts:
            p = n = 0.0
            for w in re.findall(r"[^\W\d_]+", text.lower()):
                v = self.weights.get(w, 0.0)
                p += max(v, 0.0)
                n += max(-v, 0.0)
            d = p + n + 1.0
            shares = {"Positive": p / d, "Neutral": 1.0 / d, "Negative": n / d}
            label = max(shares, key=lambda k: (shares[k], k == "Neutral", k == "Positive"))
            out.append((max(shares.values()), label))
        return out
