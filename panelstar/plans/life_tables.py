"""Life tables from death rates by age.

Rates per age group are turned into the chances of a generation that would live through all of them,
so mortality compares fairly between young and old populations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name
from panelstar.operators.ordering import keyed_tasks
from panelstar.session import cut_lineage, output_root
from panelstar.sources.tables import read_source

#: The first age of each group, by its code in the feed.
AGE_GROUPS = {
    "Age00": 0,
    "Age01_04": 1,
    "Age05_14": 5,
    "Age15_24": 15,
    "Age25_34": 25,
    "Age35_44": 35,
    "Age45_54": 45,
    "Age55_64": 55,
    "Age65_74": 65,
    "Age75_84": 75,
    "Age85_over": 85,
}
SEXES = ("All", "Male", "Female")
#: Size of the generation at birth.
BORN = 100_000.0


def age_rates(mortality_feed: DataFrame) -> DataFrame:
    """``entity, year, sex`` and ``rates``: the (age, rate) pairs with a usable death rate, by age.

    A rate is the mean over a group's lines, as deaths per person and year. The lines of a table lie in
    one task, which averages them as it reads them.
    """
    age = F.coalesce(*[F.when(F.col("age_group_code") == code, F.lit(first)) for code, first in AGE_GROUPS.items()])
    rate = F.col("death_rate_per_100000").cast("double")
    usable = ~F.isnan(rate) & (rate >= 0) & (rate < float("inf"))
    lines = (
        mortality_feed.select(
            norm_name(F.col("country_name")).alias("entity"),
            "year",
            F.initcap("sex").alias("sex"),
            age.alias("age"),
            F.when(usable, rate).alias("rate"),
        )
        .where(F.col("sex").isin(*SEXES))
    )
    means = (
        keyed_tasks(lines, mortality_feed.count(), "entity", "year", "sex")
        .groupBy("entity", "year", "sex", "age")
        .agg((F.avg("rate") / 100_000).alias("rate"))
    )
    pair = F.when(F.col("age").isNotNull() & F.col("rate").isNotNull(), F.struct("age", "rate"))
    # At most one pair per age group.
    return means.groupBy("entity", "year", "sex").agg(F.sort_array(F.collect_list(pair)).alias("rates"))


def missing_groups(rates: DataFrame) -> DataFrame:
    """``entity, year, sex`` without a life table, and the first ages of the groups they lack.

    A rate of 0 in the oldest group, of whom all die some day, counts as missing.
    """
    ages = F.array(*[F.lit(x) for x in AGE_GROUPS.values()])
    oldest = max(AGE_GROUPS.values())
    known = F.filter("rates", lambda x: (x["age"] != oldest) | (x["rate"] > 0))["age"]
    missing = F.array_except(ages, known)
    return rates.select("entity", "year", "sex", missing.alias("missing_ages")).where(F.size("missing_ages") > 0)


def life_tables_from(rates: DataFrame) -> DataFrame:
    """One row per age group of every complete table.

    ``death_probability`` holds for the whole group, ``survivors`` counts those who reach its first
    age, and ``life_expectancy`` is the mean number of years that they still live.
    """
    starts = list(AGE_GROUPS.values())
    oldest = len(starts) - 1
    width = F.array(*[F.lit(float(b - a)) for a, b in zip(starts, starts[1:])], F.lit(None).cast("double"))
    complete = rates.where((F.size("rates") == len(starts)) & (F.element_at("rates", -1)["rate"] > 0))

    def dying(rate, group):
        deaths = width[group] * rate["rate"]
        return F.when(group == oldest, 1.0).otherwise(F.least(F.lit(1.0), deaths / (1 + deaths / 2)))

    def living(alive, dead):
        return F.concat(alive, F.array(F.element_at(alive, -1) * (1 - dead)))

    def years(alive, group):
        return F.when(group == oldest, alive / F.element_at("rates", -1)["rate"]).otherwise(
            width[group] * (alive + F.col("alive")[F.least(group + 1, F.lit(oldest))]) / 2
        )

    def still_lived(group):
        return F.aggregate(F.slice("lived", group + 1, F.lit(len(starts))), F.lit(0.0), lambda a, x: a + x)

    rows = (
        complete.withColumn("dying", F.transform("rates", dying))
        .withColumn("alive", F.aggregate(F.slice("dying", 1, oldest), F.array(F.lit(BORN)), living))
        .withColumn("lived", F.transform("alive", years))
        .select("*", F.posexplode("rates").alias("group", "pair"))
    )
    alive = F.col("alive")[F.col("group")]
    return rows.select(
        "entity",
        "year",
        "sex",
        F.col("pair.age").alias("age"),
        F.col("dying")[F.col("group")].alias("death_probability"),
        alive.alias("survivors"),
        F.when(alive > 0, still_lived(F.col("group")) / alive).alias("life_expectancy"),
    )


def life_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The life tables of all areas, years and sexes; those that lack a group are listed in a table."""
    rates = cut_lineage(age_rates(read_source(spark, source_dir, "mortality_feed")))
    missing_groups(rates).write.mode("overwrite").parquet(f"{output_root(spark)}/life_table_gaps")
    return life_tables_from(rates)
