"""Build the warehouse from a folder of raw feeds, once per session.

Reports and lookups all read the same loaded warehouse.  ``loaded`` runs the
full load the first time a folder is asked for and keeps the resulting
tables (already written under the checkpoint folder) for later questions in
the same session, as a loaded database would.  A change to any input file
invalidates the entry.
"""

from __future__ import annotations

import datetime as _dt
import glob
import os
import threading

from pyspark.sql import SparkSession

from hirestar.plans.load import BatchResult, load_warehouse
from hirestar.sources.feeds import Feeds

LOAD_INPUTS = ("postings", "sentiment_results", "phrase_results", "entity_results")

_CACHE: dict[tuple, BatchResult] = {}
_LOCK = threading.Lock()


def _fingerprint(base: str) -> tuple:
    parts = []
    for name in LOAD_INPUTS:
        for path in sorted(glob.glob(os.path.join(base, f"{name}.parquet*"))):
            st = os.stat(path)
            parts.append((path, st.st_size, st.st_mtime_ns))
    return tuple(parts)


def loaded(spark: SparkSession, base: str, changed_by: str = "loader",
           changed_at: _dt.datetime | None = None) -> BatchResult:
    """The full load of the feeds in ``base`` (cached per session and inputs)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(base), changed_by, changed_at,
           _fingerprint(base))
    with _LOCK:
        if key not in _CACHE:
            f = Feeds(spark, base)
            _CACHE[key] = load_warehouse(spark, f.postings, f.sentiment_results,
                                         f.phrase_results, f.entity_results,
                                         changed_by, changed_at)
        return _CACHE[key]
