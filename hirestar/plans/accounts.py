"""Accounts of the feed: what the text-analysis service still owes, what became of each
delivered row, and how many postings are open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hirestar.functions.payloads import is_array
from hirestar.operators.keys import assign_keys, per_key_running
from hirestar.operators.stage import Stager
from hirestar.plans.load import BatchResult


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def analysis_backlog(postings: DataFrame, sentiment_results: DataFrame, phrase_results: DataFrame,
                     entity_results: DataFrame, texts_per_request: int = 5) -> DataFrame:
    """Analyses that described posting versions still lack: ``job_id, seq, analysis,
    attempts, request_no``.

    An analysis is done once any of its replies succeeded.  ``attempts`` counts the
    replies so far; ``request_no`` deals the open texts of each analysis, in order of
    arrival, into requests of ``texts_per_request``.
    """
    scored = (F.col("error").isNull() & F.col("positive").isNotNull() & F.col("neutral").isNotNull()
              & F.col("negative").isNotNull())
    feeds = {"sentiment": (sentiment_results, scored), "phrases": (phrase_results, is_array("payload")),
             "entities": (entity_results, is_array("payload"))}
    replies = None
    for name, (results, succeeded) in feeds.items():
        part = results.select("job_id", "seq", F.lit(name).alias("analysis"), succeeded.alias("done"))
        replies = part if replies is None else replies.unionByName(part)
    tried = replies.groupBy("job_id", "seq").agg(*[
        F.struct(F.lit(name).alias("analysis"), F.count_if(F.col("analysis") == name).alias("attempts"),
                 F.coalesce(F.bool_or(F.col("done") & (F.col("analysis") == name)), F.lit(False)).alias("done"))
        .alias(name) for name in feeds])
    untried = [F.struct(F.lit(name).alias("analysis"), F.lit(0).cast("bigint").alias("attempts"),
                        F.lit(False).alias("done")) for name in feeds]
    described = postings.where(F.length("job_description") > 0).select("job_id", "seq").distinct()
    owed = (described.join(tried, ["job_id", "seq"], "left")
            .select("job_id", "seq", F.inline(F.array(*[F.coalesce(F.col(name), none)
                                                       for name, none in zip(feeds, untried)])))
            .where(~F.col("done")).drop("done"))
    owed = Stager(postings.sparkSession)(owed, "owed")
    numbered, _ = assign_keys(owed, ["analysis", "seq"], "number")
    # Three rows: how many open texts the analyses before each one have.
    sizes = owed.groupBy("analysis").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("analysis").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("analysis", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.col("number") - F.col("start") - 1
    return numbered.join(F.broadcast(starts), "analysis").select(
        "job_id", "seq", "analysis", "attempts", (F.floor(place / texts_per_request) + 1).cast("bigint").alias("request_no"))


def reconcile_load(postings: DataFrame, result: BatchResult) -> DataFrame:
    """What became of the delivered rows of each UTC day of extraction after a full load:
    ``extract_date, delivered, repeated, rejected, inserted, updated``.

    The first accepted version of a posting is inserted, the others update it.  Raises
    RuntimeError if the load lost a version, or if the written fact table doesn't hold
    as many postings as were inserted.
    """
    stage = Stager(postings.sparkSession)
    versions = postings.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.min("extracted_at").alias("extracted_at"))
    first = F.min("seq").alias("seq")
    fates = (result.resolved.select("seq", F.lit("accepted").alias("fate"))
             .unionByName(result.rejected.select("seq", F.lit("rejected").alias("fate")))
             .unionByName(result.resolved.groupBy("job_id").agg(first).select("seq", F.lit("first").alias("fate")))
             .groupBy("seq").agg(F.max_by("fate", F.when(F.col("fate") == "accepted", 0).otherwise(1)).alias("fate")))
    days = stage(versions.join(fates, "seq", "left").groupBy(_utc_day("extracted_at").alias("extract_date")).agg(
        F.sum("copies").alias("delivered"), F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(F.col("fate") == "rejected").alias("rejected"), F.count_if(F.col("fate") == "first").alias("inserted"),
        F.count_if(F.col("fate") == "accepted").alias("updated"), F.count_if(F.col("fate").isNull()).alias("lost")), "days")
    inserted, lost = days.agg(F.coalesce(F.sum("inserted"), F.lit(0)), F.coalesce(F.sum("lost"), F.lit(0))).first()
    stored = result.warehouse["fact_job"].count()
    if lost or inserted != stored:
        raise RuntimeError(f"the load lost {lost} versions; it inserted {inserted} postings and the fact table has {stored}")
    return days.drop("lost")


def open_postings_by_day(accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """How many postings opened, closed and were open at the end of each UTC day:
    ``day, opened, closed, open_at_end``, without gaps from the first opening on.

    An accepted version opens its posting at ``extracted_at``, also again after a
    deletion; a request closes it at ``requested_at`` if it is open.  At equal times
    versions come first.  So a version opens unless another one came right before it,
    and a request closes only if a version did.
    """
    stage = Stager(accepted.sparkSession)
    events = (accepted.select("job_id", (F.unix_micros("extracted_at") * 2).alias("at"))
              .unionByName(requests.where(F.col("job_id").isNotNull())
                           .select("job_id", (F.unix_micros("requested_at") * 2 + 1).alias("at"))).distinct())
    ranked = stage(per_key_running(events, ["job_id"], "at", rank_col="place")
                   .select("job_id", "at", F.col("place").cast("bigint").alias("place")), "events")
    before = ranked.select("job_id", (F.col("place") + 1).alias("place"), (F.col("at") % 2).alias("before"))
    is_request, was_open = F.col("at") % 2 == 1, F.coalesce(F.col("before") == 0, F.lit(False))
    day = F.date_from_unix_date(F.floor(F.floor(F.col("at") / 2_000_000) / 86400).cast("int"))
    days = stage(ranked.join(before, ["job_id", "place"], "left").where(is_request == was_open)
                 .groupBy(day.alias("day")).agg(F.count_if(~is_request).alias("opened"), F.count_if(is_request).alias("closed")),
                 "days")
    # From here on there is a row per day of the calendar, however large the feed.
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    opened, closed = (F.coalesce(F.col(c), F.lit(0)) for c in ("opened", "closed"))
    return calendar.join(days, "day", "left").select(
        "day", opened.alias("opened"), closed.alias("closed"), F.sum(opened - closed).over(Window.orderBy("day")).alias("open_at_end"))
