"""What an asset was called and when: versions of the facts that the current state overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTS = ["symbol", "name", "max_supply", "explorer"]


def version_starts(sightings: DataFrame, before: DataFrame) -> DataFrame:
    """The sightings at which an asset's facts differ from those before: where a version begins.

    ``before`` has, per id, the facts in force before the first sighting, if there were any.
    Of an asset's sightings at the same time the last by (seq, pos) counts. Neighbours are
    compared within each day, then from day to day, so an asset with very many sightings
    isn't sorted by one task.
    """
    polls = (sightings.groupBy("id", "observed_at")
             .agg(F.max_by(F.struct(*FACTS), F.struct("seq", "pos")).alias("facts"))
             .withColumn("day", F.to_date("observed_at")))
    within = Window.partitionBy("id", "day").orderBy("observed_at")
    later = (polls.withColumn("was", F.lag("facts").over(within))
             .where(F.col("was").isNotNull() & ~F.col("facts").eqNullSafe(F.col("was"))))
    days = polls.groupBy("id", "day").agg(
        F.min("observed_at").alias("observed_at"), F.min_by("facts", "observed_at").alias("facts"),
        F.max_by("facts", "observed_at").alias("last"))
    day_before = F.lag("last").over(Window.partitionBy("id").orderBy("day"))
    first = (days.join(before, "id", "left").withColumn("was", F.coalesce(day_before, F.col("before")))
             .where(~F.col("facts").eqNullSafe(F.col("was"))))
    columns = ["id", F.col("observed_at").alias("valid_from"), "facts.*"]
    return later.select(*columns).unionByName(first.select(*columns))


def facts_before(versions: DataFrame) -> DataFrame:
    """Per id, the facts of its newest version, as ``before``."""
    return versions.groupBy("id").agg(F.max_by(F.struct(*FACTS), "valid_from").alias("before"))


def with_ends(starts: DataFrame) -> DataFrame:
    """Versions with ``valid_to``: where the asset's next one begins, NULL for the newest."""
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return starts.select("id", "valid_from", following.alias("valid_to"), *FACTS)
