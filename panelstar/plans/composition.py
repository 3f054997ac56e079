"""How the adherents of the religion classes are distributed in each continent and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name, to_number
from panelstar.plans.star import UNKNOWN_CONTINENT
from panelstar.sources.tables import read_source

#: Columns that hold a family's total; the others are branches, already counted in it.
TOTAL = "_all"


def class_shares(religion_feed: DataFrame, religion_classes: DataFrame, area_continents: DataFrame) -> DataFrame:
    """Adherents and share of every class per continent and year, each person counted once.

    An area's repeated lines are averaged first. The columns are summed as they are and become rows
    only when one line per continent and year is left.
    """
    totals = [c for c in religion_feed.columns if c.endswith(TOTAL)]
    areas = religion_feed.groupBy(norm_name(F.col("state")).alias("entity"), "year").agg(
        *[F.coalesce(F.avg(to_number(F.col(c).cast("string"))), F.lit(0.0)).alias(c) for c in totals]
    )
    located = areas.join(area_continents.select("entity", "continent"), "entity", "left").fillna(
        UNKNOWN_CONTINENT, "continent"
    )
    sums = located.groupBy("continent", "year").agg(*[F.sum(c).alias(c) for c in totals])
    long = sums.unpivot(["continent", "year"], totals, "religion", "adherents")
    classes = religion_classes.where(F.col("religion").isin(*totals)).select("religion", "religion_class")
    by_class = long.join(classes, "religion").groupBy("continent", "year", "religion_class").agg(
        F.sum("adherents").alias("adherents")
    )
    everyone = F.sum("adherents").over(Window.partitionBy("continent", "year"))
    return by_class.withColumn("share", F.try_divide("adherents", everyone))


def religion_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Religion classes by continent and year."""
    tables = ("religion_feed", "religion_classes", "area_continents")
    return class_shares(*[read_source(spark, source_dir, x) for x in tables])
