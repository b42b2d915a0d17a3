"""Every past state of each posting, as intervals of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.operators.keys import per_key_running
from hirestar.operators.stage import Stager

#: What a posting shows, and where the load's resolved versions hold it.
SHOWN = {"job_title": "job_title", "company_name": "c_company_name", "city": "l_city", "country": "l_country",
         "role_name": "r_role_name", "portal_name": "p_portal_name", "full_date": "d_full_date",
         "salary_min": "salary_min", "salary_max": "salary_max", "work_type": "work_type"}
#: Of these, the last value that is not NULL counts.
LASTING = ["job_title", "salary_min", "salary_max", "work_type"]


def posting_history(resolved: DataFrame) -> DataFrame:
    """One row per state of a posting: ``job_id, state_no, from_seq, to_seq`` and what it
    showed from the version ``from_seq`` until before ``to_seq`` (NULL: until now).

    ``resolved`` has the accepted versions of a load.  A version that changes nothing
    begins no state.  Versions and states are numbered and joined with their
    neighbours by number, so a posting with many versions is spread over many tasks.
    """
    stage = Stager(resolved.sparkSession)
    rows = resolved.select("job_id", "seq", *[F.col(c).alias(name) for name, c in SHOWN.items()])
    running = per_key_running(rows, ["job_id"], "seq", rank_col="version",
                              fill={f"last_{c}": c for c in LASTING})
    shown = F.struct(*[F.col(f"last_{c}" if c in LASTING else c).alias(c) for c in SHOWN])
    versions = stage(running.select("job_id", "seq", F.col("version").cast("long").alias("version"),
                                    shown.alias("shown")), "shown")
    before = versions.select("job_id", (F.col("version") + 1).alias("version"), F.col("shown").alias("before"))
    begun = (versions.join(before, ["job_id", "version"], "left").where(~F.col("shown").eqNullSafe(F.col("before")))
             .select("job_id", "seq", "shown"))
    states = stage(per_key_running(begun, ["job_id"], "seq", rank_col="state_no")
                   .withColumn("state_no", F.col("state_no").cast("int")), "states")
    following = states.select("job_id", (F.col("state_no") - 1).alias("state_no"), F.col("seq").alias("to_seq"))
    return stage(states.join(following, ["job_id", "state_no"], "left").select(
        "job_id", "state_no", F.col("seq").alias("from_seq"), "to_seq", "shown.*"), "history")
