"""Offline text analysis: tone, key phrases and named entities.

* Tone: words are matched against a lexicon of weighted tone words
  by a join after exploding words.
* Key phrases: rapid automatic keyword extraction (Rose et al., 2010) with
  explode, per-document aggregation and a per-document top-k window.
* Entities: e-mail, web address and IPv4 patterns, then the names of a
  gazetteer.  Names are joined with the texts on their first word and compared
  with the words that follow it, so the gazetteer can have any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from hirestar.functions.sentiment import classify_sentiment, to_score
from hirestar.operators.stage import Stager

WORD = r"\p{L}+"
TERM = r"[\p{L}\p{N}]+"
#: Characters of text in one task.  Their words, one row each, are sorted several times,
#: which takes many times the memory.
TASK_CHARS = 2_000_000


def _words(col: str, pattern: str) -> F.Column:
    return F.transform(F.regexp_extract_all(F.col(col), F.lit(pattern), 0), lambda w: F.lower(w))


def _by_document(docs: DataFrame, ids: list[str], text_col: str) -> DataFrame:
    """The documents dealt out by key, to so many tasks that each can sort its words in memory.

    ``docs`` is read twice, first for the length of the texts.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    return docs.repartition(max(1, math.ceil(chars / TASK_CHARS)), *ids)


def text_sentiment(docs: DataFrame, lexicon: DataFrame, text_col: str = "text",
                   id_cols: tuple[str, ...] = ("job_id", "seq")) -> DataFrame:
    """Class shares, confidence score and labels from lexicon tone words.

    positive = P/(P+N+1), negative = N/(P+N+1), neutral = 1/(P+N+1), where P
    and N sum the weights of positive and negative word occurrences.
    """
    docs = docs.where(F.length(text_col) > 0)
    words = docs.select(*id_cols, F.explode(_words(text_col, WORD)).alias("term"))
    lex = lexicon.select(F.lower("term").alias("term"), "polarity", "weight")
    scored = (words.join(lex, "term")
              .groupBy(*id_cols).agg(
                  F.sum(F.when(F.col("polarity") == "positive", F.col("weight"))).alias("_p"),
                  F.sum(F.when(F.col("polarity") == "negative", F.col("weight"))).alias("_n")))
    scored = docs.select(*id_cols).join(scored, list(id_cols), "left").fillna(0.0, ["_p", "_n"])
    denom = F.col("_p") + F.col("_n") + F.lit(1.0)
    shares = scored.select(*id_cols, (F.col("_p") / denom).alias("positive"),
                           (F.lit(1.0) / denom).alias("neutral"),
                           (F.col("_n") / denom).alias("negative"))
    top = F.greatest("positive", "neutral", "negative")
    score = to_score(top)
    return shares.select(
        *id_cols, "positive", "neutral", "negative", score.alias("sentiment_score"),
        F.when(F.col("neutral") >= top, "Neutral")
        .when(F.col("positive") >= F.col("negative"), "Positive").otherwise("Negative")
        .alias("model_label"),
        classify_sentiment(score).alias("sentiment_label"))


def key_phrases(docs: DataFrame, stopwords: DataFrame, k: int = 10, text_col: str = "text",
                id_cols: tuple[str, ...] = ("job_id", "seq")) -> DataFrame:
    """Top ``k`` RAKE phrases per document: ``*id_cols, rank, phrase, score``.

    Candidates are maximal runs of non-stop words separated only by white
    space; a word scores deg/freq over the document's candidates and a phrase
    the sum over its words.  Ties break on the phrase text.
    """
    ids = list(id_cols)
    # Every later aggregation and window is per document: partition once by
    # the document key so none of them shuffles word-level rows again.
    docs = _by_document(docs.where(F.length(text_col) > 0).select(*ids, text_col), ids, text_col)
    # Chunks are the text between any character that is neither a letter, a
    # digit nor white space; words inside a chunk are separated by white space.
    chunks = docs.select(*ids, F.posexplode(F.split(F.lower(F.col(text_col)),
                                                    r"(?U)[^\p{L}\p{N}\s]+", -1))
                         .alias("_c", "chunk"))
    words = chunks.select(*ids, "_c", F.posexplode(F.regexp_extract_all("chunk", F.lit(TERM), 0))
                          .alias("_w", "word"))
    stop = stopwords.select(F.lower("word").alias("word")).distinct().withColumn("_stop", F.lit(True))
    words = words.join(stop, "word", "left")
    # A phrase is numbered by the stop words before it within its chunk.
    order = Window.partitionBy(*ids, "_c").orderBy("_w")
    words = (words.withColumn("_ph", F.sum(F.when(F.col("_stop"), 1).otherwise(0)).over(order))
             .where(F.col("_stop").isNull()))
    phrases = (words.groupBy(*ids, "_c", "_ph")
               .agg(F.array_sort(F.collect_list(F.struct("_w", "word"))).alias("_ws"))
               .select(*ids, F.transform("_ws", lambda x: x["word"]).alias("words")))
    phrases = phrases.withColumns({"phrase": F.array_join("words", " "),
                                   "_len": F.size("words")})
    # deg/freq per word over the document's candidates, as a window over the
    # exploded candidates: the rows are already partitioned by document, so
    # this neither shuffles nor evaluates the candidates a second time.
    per_doc_word = Window.partitionBy(*ids, "word")
    scored = (phrases.select(*ids, "phrase", "_len", F.posexplode("words").alias("_i", "word"))
              .withColumn("_ws", F.sum("_len").over(per_doc_word)
                          / F.count(F.lit(1)).over(per_doc_word))
              .select(*ids, "phrase", "_i", "word", "_ws").distinct()
              .groupBy(*ids, "phrase")
              # Sums in another order differ in the last digits, which would decide ties.
              .agg(F.round(F.sum("_ws"), 9).alias("score")))
    rank = F.row_number().over(Window.partitionBy(*ids).orderBy(F.desc("score"), "phrase"))
    return (scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select(*ids, "rank", "phrase", "score"))


OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: Each kind's pattern, and a text that every match contains, which is found faster.
PATTERNS = {
    "Email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*\.[A-Za-z]{2,}", "@"),
    "URL": (r"(?U)https?://\S*[^\s.,)]", "://"),
    "IPAddress": (rf"(?<![0-9]){OCTET}(?:\.{OCTET}){{3}}(?![0-9])", "."),
}
SIGNS = r"^[^\p{L}\p{N}]*"
WORD_END = r"(?<=[\p{L}\p{N}])(?![\p{L}\p{N}])"


def _pattern_mentions(texts: DataFrame, ids: list[str]) -> DataFrame:
    """``*ids, kind, name, start, stop`` of every match; offsets count from 0.

    The text between matches and the matches themselves, added up, give the offsets.
    """
    parts = [F.when(F.contains("doc_text", F.lit(sign)) & F.col("doc_text").rlike(pattern), F.struct(
                 F.lit(kind).alias("kind"), F.split("doc_text", pattern, -1).alias("gap"),
                 F.regexp_extract_all("doc_text", F.lit(pattern), 0).alias("name")))
             for kind, (pattern, sign) in PATTERNS.items()]
    found = (texts.select(*ids, F.explode(F.array(*parts)).alias("part")).where("part is not null")
             .select(*ids, "part.kind", F.posexplode(F.arrays_zip("part.gap", "part.name")).alias("at", "one"))
             .select(*ids, "kind", "at", "one.gap", "one.name").where(F.col("name").isNotNull()))
    upto = Window.partitionBy(*ids, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.length("gap") + F.length("name")).over(upto)
    return found.select(*ids, "kind", "name", (stop - F.length("name")).alias("start"), stop.alias("stop"))


def _name_places(texts: DataFrame, gazetteer: DataFrame, ids: list[str]) -> DataFrame:
    """``*ids, name, types, start, stop`` of every whole-word occurrence of a name.

    A name is what comes before its first word, this word, and the rest.  Texts are cut
    at the ends of words, so each piece is a word with the signs before it.
    """
    names = (gazetteer.select("name", "entity_type").groupBy("name")
             .agg(F.array_sort(F.collect_set("entity_type")).alias("types"))
             .withColumn("lead", F.regexp_extract("name", SIGNS, 0))
             .withColumn("word", F.regexp_extract("name", TERM, 0)).where("word <> ''")
             .withColumn("rest", F.expr("substring(name, length(lead) + length(word) + 1)")))
    longest = names.agg(F.max(F.size(F.split("rest", WORD_END, -1)))).first()[0] or 1
    order = Window.partitionBy(*ids).orderBy("at")
    pieces = (texts.select(*ids, F.posexplode(F.split("doc_text", WORD_END, -1)).alias("at", "piece"))
              .withColumn("gap", F.regexp_extract("piece", SIGNS, 0)))
    words = pieces.select(
        *ids, "at", "gap", F.expr("substring(piece, length(gap) + 1)").alias("word"),
        F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.array_join(F.collect_list("piece").over(order.rowsBetween(1, longest)), "").alias("after"))
    begins = (F.col("lead") == "") | (F.endswith("gap", "lead")
                                      & ((F.length("gap") > F.length("lead")) | (F.col("at") == 0)))
    ends = F.startswith("after", "rest") & ~F.expr("substring(after, length(rest) + 1, 1)").rlike(TERM)
    start = F.col("end") - F.length("word") - F.length("lead")
    return words.join(names, "word").where(begins & ends).select(
        *ids, "name", "types", start.alias("start"), (start + F.length("name")).alias("stop"))


def _left_to_right(found: Column) -> Column:
    """Of sorted matches with ``start`` and ``stop``, those that begin after the last one taken."""
    def take(taken: Column, one: Column) -> Column:
        free = (F.size(taken) == 0) | (F.element_at(taken, -1)["stop"] <= one["start"])
        return F.when(free, F.concat(taken, F.array(one))).otherwise(taken)

    return F.aggregate(found, F.slice(found, 1, 0), take)


def text_entities(docs: DataFrame, gazetteer: DataFrame, text_col: str = "text",
                  id_cols: tuple[str, ...] = ("job_id", "seq")) -> DataFrame:
    """Entity mentions: ``*id_cols, start (1-based), entity_name, entity_type,
    confidence``; patterns score 1.0 and gazetteer names 0.8.

    Names are found outside pattern mentions, from left to right, the longest at
    each place.  A name needs a letter or digit.
    """
    ids = list(id_cols)
    texts = docs.where(F.length(text_col) > 0).select(*ids, F.col(text_col).alias("doc_text"))
    marks = Stager(docs.sparkSession)(_pattern_mentions(texts, ids), "pattern-mentions")
    places = _name_places(_by_document(texts, ids, "doc_text"), gazetteer, ids).unionByName(
        marks.select(*ids, "start", "stop"), allowMissingColumns=True)
    # A pattern mention has no name here.  One that begins earlier or later may overlap a name.
    by_start = Window.partitionBy(*ids).orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    from_end = Window.partitionBy(*ids).orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    mark = F.col("name").isNull()
    free = (places.withColumn("marked", F.coalesce(F.max(F.when(mark, F.col("stop"))).over(by_start), F.lit(0)))
            .withColumn("next", F.min(F.when(mark, F.col("start"))).over(from_end))
            .where(~mark & (F.col("marked") <= F.col("start"))
                   & F.coalesce(F.col("next") >= F.col("stop"), F.lit(True)))
            .groupBy(*ids, "start").agg(F.max(F.struct("stop", "name", "types")).alias("one"))
            .select(*ids, "start", "one.*"))
    # Overlapping names form runs, which are short; each is read from left to right.
    before = Window.partitionBy(*ids).orderBy("start")
    own_run = free.withColumn("opens", F.coalesce(
        F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True)))
    taken = (own_run.withColumn("run", F.sum(F.col("opens").cast("int")).over(before))
             .groupBy(*ids, "run").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "name", "types"))).alias("found"))
             .select(*ids, F.explode(_left_to_right(F.col("found"))).alias("one")))
    names = taken.select(*ids, "one.start", "one.name", F.explode("one.types").alias("kind"), F.lit("0.8000").alias("sure"))
    return names.unionByName(marks.select(*ids, "start", "name", "kind", F.lit("1.0000").alias("sure"))).select(
        *ids, (F.col("start") + 1).cast("int").alias("start"), F.col("name").alias("entity_name"),
        F.col("kind").alias("entity_type"), F.col("sure").cast("decimal(5,4)").alias("confidence"))
