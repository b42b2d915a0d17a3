"""Skill demand by role and place, and the names that a question contains.

Postings carry a city and a country; a list of city regions adds the states,
provinces or regions that a city lies in, which may be several.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from hirestar.functions.text import is_blank, norm_key
from hirestar.plans.load import Warehouse


def location_regions(wh: Warehouse, city_regions: DataFrame) -> DataFrame:
    """``location_id, country, region`` of each location, in the texts of the list."""
    listed = (city_regions.where("region is not null")
              .select(norm_key("city").alias("_city"), norm_key("country").alias("_country"), "country", "region"))
    places = wh["dim_location"].select("location_id", norm_key("city").alias("_city"),
                                       norm_key("country").alias("_country"))
    return places.join(listed, ["_city", "_country"]).select("location_id", "country", "region").distinct()


def skills_by_role_and_region(wh: Warehouse, city_regions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested skills of each role in each region.

    Links are counted per role, location and skill before locations are spread over
    their regions, so a city in several regions multiplies counts, not postings.
    """
    counts = (wh["fact_job"].select("job_id", "role_id", "location_id").join(wh["job_skill"], "job_id")
              .groupBy("role_id", "location_id", "skill_id").agg(F.count(F.lit(1)).alias("links"))
              .join(location_regions(wh, city_regions), "location_id")
              .groupBy("role_id", "country", "region", "skill_id").agg(F.sum("links").alias("job_count")))
    order = Window.partitionBy("role_id", "country", "region").orderBy(F.desc("job_count"), "skill_id")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(wh["dim_role"], "role_id").join(wh["dim_skill"], "skill_id")
            .select("role_id", "role_name", "country", "region", "rank", "skill_id", "skill_name", "job_count"))


@dataclass
class Named:
    """The names that a question contains, in lower case."""

    roles: set[str] = field(default_factory=set)
    countries: set[str] = field(default_factory=set)
    regions: set[str] = field(default_factory=set)
    cities: set[str] = field(default_factory=set)
    spelled: dict[str, str] = field(default_factory=dict)  # as in the question
    rest: str = ""  # the question with a bar in place of each of their letters

    @property
    def places(self) -> set[str]:
        return self.countries | self.regions | self.cities


KINDS = ("role", "country", "region", "city")


def names_in(wh: Warehouse, city_regions: DataFrame, question: str) -> Named:
    """Find roles and places in a question, whole words in any case, with or without a plural s.

    A name inside a longer one doesn't count: "New York City" isn't New York.  A place
    name of several kinds is a country, or else a region.
    """
    sources = (("role", wh["dim_role"], "role_name"), ("country", wh["dim_location"], "country"),
               ("region", city_regions, "region"), ("city", wh["dim_location"], "city"))
    listed = None
    for kind, table, column in sources:
        own = table.where(~is_blank(column)).select(F.lit(kind).alias("kind"), norm_key(column).alias("name"))
        listed = own if listed is None else listed.unionByName(own)
    asked = F.lower(F.lit(question))
    # At most as many rows as the question has parts that start and end with a word.
    rows = listed.where(F.contains(asked, F.col("name"))).distinct().collect()
    text = wh["dim_role"].sparkSession.range(1).select(asked).first()[0]
    kinds: dict[str, set[str]] = {}
    for kind, name in rows:
        kinds.setdefault(name, set()).add(kind)
    places = [(m.start(), m.start() + len(name), name) for name in kinds
              for m in re.finditer(rf"(?<![^\W_])(?={re.escape(name)}s?(?![^\W_]))", text)]
    places.sort(key=lambda p: (p[0], -p[1]))
    named, reach, rest = Named(), 0, list(text)
    original = question if len(question) == len(text) else text
    for start, end, name in places:
        if end <= reach:  # inside a longer name, which begins no later
            continue
        reach = end
        rest[start:end] = "|" * (end - start)
        named.spelled.setdefault(name, original[start:end])
        own = kinds[name]
        if "role" in own:
            named.roles.add(name)
        for kind, found in (("country", named.countries), ("region", named.regions), ("city", named.cities)):
            if kind in own:
                found.add(name)
                break
    named.rest = "".join(rest)
    return named


def narrowed(wh: Warehouse, city_regions: DataFrame, named: Named) -> Warehouse:
    """The warehouse with only the postings of the named roles and places."""
    def is_one(column: str, names: set[str]) -> Column:
        return norm_key(column).isin(sorted(names))

    tables = dict(wh.tables)
    if named.roles:
        tables["dim_role"] = tables["dim_role"].where(is_one("role_name", named.roles))
        tables["fact_job"] = tables["fact_job"].join(tables["dim_role"].select("role_id"), "role_id", "left_semi")
    if named.places:
        places = tables["dim_location"]
        for column, names in (("country", named.countries), ("city", named.cities)):
            if names:
                places = places.where(is_one(column, names))
        if named.regions:
            inside = location_regions(wh, city_regions).where(is_one("region", named.regions))
            places = places.join(inside.select("location_id"), "location_id", "left_semi")
        tables["dim_location"] = places
        tables["fact_job"] = tables["fact_job"].join(places.select("location_id"), "location_id", "left_semi")
    if named.roles or named.places:
        tables["job_skill"] = tables["job_skill"].join(tables["fact_job"].select("job_id"), "job_id", "left_semi")
    return Warehouse(tables, wh.counters, wh.last_seq)


def skills_for_question(wh: Warehouse, city_regions: DataFrame, question: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested skills among the postings that a question is about, with
    the ``roles`` and ``places`` applied; a place that no posting names is missing there."""
    named = names_in(wh, city_regions, question)
    top = (narrowed(wh, city_regions, named)["job_skill"].groupBy("skill_id")
           .agg(F.count(F.lit(1)).alias("job_count")).orderBy(F.desc("job_count"), "skill_id").limit(k))
    listed = [F.lit(sorted(names)).cast("array<string>").alias(column)
              for column, names in (("roles", named.roles), ("places", named.places))]
    order = Window.orderBy(F.desc("job_count"), "skill_id")
    return (top.withColumn("position", F.row_number().over(order)).join(wh["dim_skill"], "skill_id")
            .select("position", "skill_id", "skill_name", "job_count", *listed))
