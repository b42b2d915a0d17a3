"""Secret scans of versioned texts with an incremental ledger of blobs.

Texts are addressed by their content.  The ledger remembers which blob has been
scanned by which version of which rule, with the findings.  A scan reads only
the pairs that the ledger lacks, one copy of each blob, and joins old and new
findings back to every path that holds the blob.  Everything runs as DataFrame
and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from hirestar.operators.stage import Stager


@dataclass(frozen=True)
class Rule:
    """Finds ``pattern`` from left to right without overlaps.  Of the matches,
    those stay whose ``group`` has at least ``least`` characters.  ``quick`` is a
    cheaper pattern that every text with a finding matches.  Raise ``version``
    with every change, so that known blobs are scanned again."""

    kind: str
    pattern: str
    quick: str
    group: int = 0
    least: int = 1
    version: int = 1


#: Assignments to a telling name, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""",
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12}", least=16),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{32}", least=32),
)

_SPANS = "array<struct<start:bigint,place:int,kind:string,end:bigint>>"


def _in_blocks(items: Column, start: Column, enter: Callable, add: Callable, size: int = 256) -> Column:
    """Fold ``items`` with ``add``, and return what each block of ``size`` items ended with.

    ``enter(state, block)`` gives the state that a block begins with, from the one that
    the block before it ended with.  A list or text that grows in the state is copied for
    every item, so it should be begun anew in each block; then the cost of a text follows
    the number of its findings.
    """
    def cut(whole: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(size)), lambda i: i <= F.size(whole))
        return F.transform(starts, lambda i: F.slice(whole, i, size))

    # As an array's only element the items are computed once, not for every block.
    blocks = F.flatten(F.transform(F.array(items), cut))
    begin = F.struct(start.alias("last"), F.slice(F.array(start), 1, 0).alias("ends"))

    def block_end(state: Column, block: Column) -> Column:
        return F.struct(F.aggregate(block, enter(state["last"], block), add).alias("last"),
                        F.concat(state["ends"], F.array(state["last"])).alias("ends"))

    return F.aggregate(blocks, begin, block_end, lambda state: F.concat(state["ends"], F.array(state["last"])))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """``start, place, kind, end`` of each finding, counted in code points.

    Splitting at the matches gives the text between them, so running sums of
    both lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(between.alias("gap"), lengths.alias("size"), judged.alias("own"))
    empty = F.array().cast(_SPANS)

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.coalesce(step["size"], F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(place).alias("place"),
                       F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(step["own"] >= rule.least,
                                                F.concat(state["found"], F.array(one)))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("found"))
    ends = _in_blocks(steps, start, lambda last, _: F.struct(last["at"].alias("at"), empty.alias("found")), add)
    return F.flatten(F.transform(ends, lambda state: state["found"]))


def scan_blobs(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``texts(blob, text)`` for all ``rules``."""
    parts = []
    for place, rule in enumerate(rules):
        # Most texts have no finding; a plain search is much cheaper than spans.
        found = F.when(F.col("text").rlike(rule.quick), _spans(F.col("text"), rule, place))
        parts.append(F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                              F.coalesce(found, F.array().cast(
                                  _SPANS))
                              .alias("findings")))
    return texts.select("blob", F.inline(F.array(*parts)))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None,
                  rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Scan every version of every path and return ``(findings, ledger)``.

    ``findings`` has a row per version: the id, ``blob`` (its SHA-256) and
    ``spans``, an array of start, place of the rule, kind and end, in code
    points, by start and then by the order of the rules.  ``ledger`` holds the
    given ledger and the new rows; pass it to the next scan.  A null text counts
    as empty, and repeated texts are scanned once.  Other columns are ignored.
    """
    stage = Stager(versions.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    paths = stage(versions.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob")), "paths")
    wanted = paths.groupBy("blob").agg(F.min("id").alias("id"))
    if ledger is not None:
        current = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                   for r in rules]
        pairs = wanted.select("id", "blob", F.inline(F.array(*current)))
        missing = pairs.join(ledger, ["blob", "kind", "version"], "left_anti")
        wanted = missing.select("id", "blob").distinct()
    # An id may be null or repeat; with the blob it still names the right text.
    held = versions.select(F.col(id_col).alias("held"), F.sha2(text, 256).alias("blob"),
                           text.alias("text")).alias("held")
    unseen = (held.join(wanted.alias("wanted"), F.col("held.held").eqNullSafe(F.col("wanted.id"))
                        & (F.col("held.blob") == F.col("wanted.blob"))).select("held.blob", "text"))
    fresh = scan_blobs(unseen, rules)
    if ledger is not None:
        fresh = fresh.join(ledger, ["blob", "kind", "version"], "left_anti")
    fresh = stage(fresh, "ledger")
    known = fresh if ledger is None else ledger.select(*fresh.columns).unionByName(fresh)
    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    by_blob = (known.where((F.size("findings") > 0) & (kinds[F.col("kind")] == F.col("version")))
               .dropDuplicates(["blob", "kind"])
               .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("spans")))
    findings = paths.join(by_blob, "blob", "left").select(
        F.col("id").alias(id_col), "blob",
        F.coalesce("spans", F.array().cast(
            _SPANS)).alias("spans"))
    return findings, known


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """``text`` with each finding replaced by ``mark``; overlapping ones count as one.

    Each block of findings cuts its own stretch out of the text, and its findings are
    cut from that.
    """
    def state(at: Column, begin: Column, stretch: Column, done: Column) -> Column:
        return F.struct(at.alias("at"), begin.alias("begin"), stretch.alias("stretch"), done.alias("done"))

    def enter(last: Column, block: Column) -> Column:
        reach = F.array_max(F.transform(block, lambda span: span["end"])) - last["at"]
        return state(last["at"], last["at"], F.substring(text, (last["at"] + 1).cast("int"), reach.cast("int")), F.lit(""))

    def replace(now: Column, span: Column) -> Column:
        between = F.substring(now["stretch"], (now["at"] - now["begin"] + 1).cast("int"),
                              (span["start"] - now["at"]).cast("int"))
        return state(F.greatest(now["at"], span["end"]), now["begin"], now["stretch"],
                     F.when(span["start"] < now["at"], now["done"]).otherwise(F.concat(now["done"], between, F.lit(mark))))

    zero = F.lit(0).cast("bigint")
    ends = _in_blocks(spans, state(zero, zero, F.lit(""), F.lit("")), enter, replace)
    rest = F.substring(text, (F.element_at(ends, -1)["at"] + 1).cast("int"), F.length(text))
    return F.concat(F.array_join(F.transform(ends, lambda end: end["done"]), ""), rest)
