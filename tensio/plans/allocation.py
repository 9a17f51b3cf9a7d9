"""Room allocation: who would get a place, round by round, by social tier.

Within a round, students and residences are matched by deferred acceptance.
Every student asks for the residence they wish most among those that have not
refused them; a residence with more askers than places keeps the best and from
then on refuses everyone after the last of these. Refusals only grow, so this
ends when no residence is over-full. The result is stable, and no stable result
is better for any student.

One pass is a few aggregations over all years at once. What passes from one to the
next is a small table with the last admitted request of each full residence.
Residences go by a number meanwhile: Spark aggregates numbers by hash, but sorts all
rows first to find the least of a text or struct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensio.operators.staging import stage, unstage

# the rounds of a year in order, each with the column of its places
ROUNDS = {"Tour 1": "places_r1", "Tour 2": "places_r2", "Tour 3": "places_r3", "Tour 4": "places_r4",
          "Phase complémentaire": "places_compl"}
# parts that the askers of one residence are dealt into before the best are found
PARTS = 32
STUDENT = ["year", "student"]
SITE = ["year", "residence"]


# sorts the requests for a residence: the better tier first, then the earlier request
PRIORITY = ["tier_order", "fact_id"]


def _tier_order() -> Column:
    """Higher tiers first, tiers that are no number last."""
    tier = F.col("tier").try_cast("double")
    return F.when(tier.isNotNull() & ~F.isnan(tier), -tier).otherwise(F.lit(float("inf")))


def numbered_sites(dated: DataFrame) -> DataFrame:
    """Each residence and year with a number (``site``) and its largest value of each place column."""
    sites, _ = stage(dated.groupBy(*SITE).agg(*[F.max(c).alias(c) for c in ROUNDS.values()]).withColumn(
        "site", F.monotonically_increasing_id()), "sites")
    return sites


def requests_by_round(dated: DataFrame, sites: DataFrame) -> DataFrame:
    """Each student's request for each residence and round, with the places offered there.

    Of repeated requests only the first counts. ``places`` is the residence's
    largest value of the year, rounded down; null or negative is 0.
    """
    offered = sites.select(*SITE, "site", F.explode(F.create_map(*[x for label, c in ROUNDS.items() for x in (
        F.lit(label), F.greatest(F.floor(F.coalesce(c, F.lit(0.0))), F.lit(0)))])).alias("round_label", "places"))
    asked = dated.where(F.col("student").isNotNull() & F.col("round_label").isin(list(ROUNDS))).withColumn(
        "tier_order", _tier_order())
    return asked.groupBy(*STUDENT, "residence", "round_label").agg(
        F.min_by("tier_order", "fact_id").alias("tier_order"), F.min("fact_id").alias("fact_id")).join(
        offered, [*SITE, "round_label"]).select(*STUDENT, "round_label", "site", *PRIORITY, "places")


def _choices(requests: DataFrame, refused: DataFrame | None) -> DataFrame:
    """The first request of each student that no residence refuses (``refused``: last admitted priorities)."""
    if refused is not None:
        requests = requests.join(refused, "site", "left").where(
            F.col("last").isNull() | (F.struct(*PRIORITY) <= F.col("last"))).drop("last")
    return requests.groupBy(*STUDENT).agg(
        *[F.min_by(c, "fact_id").alias(c) for c in ("site", "tier_order", "places")], F.min("fact_id").alias("fact_id"))


def _last_admitted(choices: DataFrame) -> DataFrame:
    """For each residence with more askers than places, the priority of the last asker that it keeps.

    Each part of a residence's askers is cut to its places (and one more) before
    the parts meet, so a residence that most students want fills no task.
    """
    part = F.pmod(F.xxhash64("fact_id"), F.lit(PARTS))
    asked = choices.select("site", *PRIORITY, "places")
    in_part = F.row_number().over(Window.partitionBy("site", part).orderBy(*PRIORITY))
    best = asked.withColumn("number", in_part).where(F.col("number") <= F.col("places") + 1)
    overall = F.row_number().over(Window.partitionBy("site").orderBy(*PRIORITY))
    return best.withColumn("number", overall).groupBy("site").agg(
        F.max(F.when(F.col("number") <= F.col("places"), F.struct(*PRIORITY))).alias("last"),
        F.max(F.col("number") > F.col("places")).alias("over")).where("over").select("site", "last")


def match(requests: DataFrame) -> DataFrame:
    """The successful request of every student that gets a place: ``year, student, fact_id, site``.

    Residences without places take no part, so ``requests`` has none for them.
    """
    refused = path = None
    while True:
        new, new_path = stage(_last_admitted(_choices(requests, refused)), "refused")
        if new.isEmpty():
            unstage(new, new_path)
            return _choices(requests, refused).select(*STUDENT, "fact_id", "site")
        if refused is not None:
            both, both_path = stage(refused.union(new).groupBy("site").agg(F.min("last").alias("last")), "refused")
            unstage(new, new_path)
            unstage(refused, path)
            new, new_path = both, both_path
        refused, path = new, new_path


def allocate_rooms(facts: DataFrame) -> DataFrame:
    """One row per year and requesting student, with the request that got a place (else nulls).

    Students take part in each round that they request in until they have a
    place. They prefer their earlier requests; residences prefer higher tiers,
    then earlier requests. Rows without a year, a student or a known round
    label take no part.
    """
    dated = facts.where(F.col("year").isNotNull())
    sites = numbered_sites(dated)
    requests, _ = stage(requests_by_round(dated, sites), "round-requests", ["round_label"])
    placed = []
    for label in ROUNDS:
        here = requests.where((F.col("round_label") == label) & (F.col("places") > 0))
        if placed:
            here, _ = stage(here.join(reduce(DataFrame.union, placed), STUDENT, "left_anti"), "open-requests")
        found, _ = stage(match(here).withColumn("round_label", F.lit(label)), "placed")
        placed.append(found)
    return requests.select(*STUDENT).distinct().join(reduce(DataFrame.union, placed), STUDENT, "left").join(
        sites.select("site", "residence"), "site", "left").select(*STUDENT, "fact_id", "residence", "round_label")
