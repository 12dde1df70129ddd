"""Population counts by area, year, group (``level_1``) and age band (``level_2``). Groups overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marlstone.functions.scalars import cast_if_matches, percent, percent_change
from marlstone.operators.growth import growth_extremes, with_growth
from marlstone.operators.ordering import top_per_group
from marlstone.sources.delimited import read_csv
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import SCHEMAS, read_table
from marlstone.workspace import materialize

# The level_1 value for the total resident population.
ALL_RESIDENTS = "Total Residents"


def _parse_head_count() -> Column:
    return cast_if_matches(F.col("head_count"), "[0-9]{1,12}", "bigint")


def _with_valid_head_count(population: DataFrame) -> DataFrame:
    return population.withColumn("people", _parse_head_count()).filter(
        F.col("people").isNotNull()
    )


def _is_all_residents() -> Column:
    return F.col("level_1") == ALL_RESIDENTS


def _group_memberships() -> Column:
    """Return a row's ``(dimension, group_name)`` pairs. Matching is case-sensitive, so 'Male' excludes 'Female'."""
    group = F.col("level_1")
    group_by_dimension = {
        "male": F.when(group.contains("Male"), group),
        "female": F.when(group.contains("Female"), group),
        "ethnicity": F.when(~group.rlike("Male|Female|Residents"), group),
        "age": F.when(_is_all_residents(), F.col("level_2")),
    }
    pairs = (
        F.struct(F.lit(dimension).alias("dimension"), name.alias("group_name"))
        for dimension, name in group_by_dimension.items()
    )
    return F.filter(F.array(*pairs), lambda pair: pair["group_name"].isNotNull())


def population_area_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's yearly population per area, with its growth rate and share of the area's residents."""
    group_keys = ["area_id", "level_1", "census_year"]
    valid_counts = _with_valid_head_count(read_table(spark, data_dir, "population"))
    yearly_totals = materialize(
        valid_counts.groupBy(*group_keys).agg(F.sum("people").alias("people"))
    )
    residents = yearly_totals.filter(_is_all_residents()).select(
        "area_id", "census_year", F.col("people").alias("residents")
    )
    return (
        with_growth(yearly_totals, ["area_id", "level_1"], "census_year", "people")
        .join(residents, ["area_id", "census_year"], "left")
        .select(
            *group_keys,
            "people",
            "growth_pct",
            percent(F.col("people"), F.col("residents")).alias("share_pct")
        )
    )


def population_growth_extremes(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Find the sex, ethnicity and age groups with the highest, lowest or zero growth in each area.

    Growth is measured from the area's earliest year to its latest.
    """
    # Only the all-residents group needs age bands, so the other groups are partially aggregated before the shuffle.
    endpoints = materialize(
        _with_valid_head_count(read_table(spark, data_dir, "population"))
        .groupBy(
            "area_id",
            "level_1",
            F.when(_is_all_residents(), F.col("level_2")).alias("level_2"),
            "census_year",
        )
        .agg(F.sum("people").alias("people"))
        .groupBy("area_id", "level_1", "level_2")
        .agg(
            F.min("census_year").alias("first_year"),
            F.max("census_year").alias("last_year"),
            F.min_by("people", "census_year").alias("first_people"),
            F.max_by("people", "census_year").alias("last_people"),
        )
    )
    year_ranges = endpoints.groupBy("area_id").agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )
    first_count = F.col("first_people")
    last_count = F.col("last_people")
    growth_rates = (
        endpoints.join(year_ranges, ["area_id", "first_year", "last_year"], "left_semi")
        .filter((F.col("first_year") < F.col("last_year")) & (first_count > 0))
        .select(
            "area_id",
            F.inline(_group_memberships()),
            first_count,
            last_count,
            percent_change(last_count, first_count).alias("growth_pct"),
        )
    )
    return growth_extremes(
        growth_rates, ["area_id", "dimension"], "group_name", count
    ).select(
        "area_id",
        "dimension",
        "finding",
        "place",
        "group_name",
        first_count,
        last_count,
        "growth_pct",
    )


def population_leaders_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    counts_csv: str | None = None,
) -> DataFrame:
    """Report yearly growth and population share for the largest ethnic group and age band of the latest year.

    Counts are read from ``counts_csv`` if given. Rows without a numeric count are quarantined in the
    ``set_aside`` table. Yearly totals for all groups and age bands are written as reports.
    """
    if counts_csv:
        population = read_csv(spark, counts_csv, SCHEMAS["population"])
    else:
        population = read_table(spark, data_dir, "population")
    people_sum = F.sum("people").alias("people")
    totals = materialize(
        _with_valid_head_count(population)
        .groupBy("level_1", "level_2", "census_year")
        .agg(people_sum)
    )
    residents = totals.filter(_is_all_residents())

    job_output = JobOutput(spark, output)
    job_output.table("set_aside", population.filter(_parse_head_count().isNull()))
    job_output.reports(
        group_totals=totals.groupBy("level_1", "census_year").agg(people_sum),
        age_band_totals=residents.groupBy("level_2", "census_year").agg(people_sum),
    )

    yearly_totals = (
        totals.select("census_year", "people", F.inline(_group_memberships()))
        .filter(F.col("dimension").isin("ethnicity", "age"))
        .groupBy("dimension", "group_name", "census_year")
        .agg(people_sum)
    )
    top_groups = top_per_group(
        yearly_totals,
        ["dimension"],
        [F.desc("census_year"), F.desc("people"), "group_name"],
        1,
    )
    top_group_totals = yearly_totals.join(
        top_groups.select("dimension", "group_name"),
        ["dimension", "group_name"],
        "left_semi",
    )
    return (
        with_growth(top_group_totals, ["dimension"], "census_year", "people")
        .withColumn(
            "mean_growth_pct", F.avg("growth_pct").over(Window.partitionBy("dimension"))
        )
        .join(
            residents.groupBy("census_year").agg(F.sum("people").alias("all_people")),
            "census_year",
            "left",
        )
        .select(
            "dimension",
            "census_year",
            "group_name",
            "people",
            "all_people",
            "growth_pct",
            percent(F.col("people"), F.col("all_people")).alias("share_pct"),
            "mean_growth_pct",
        )
    )


JOBS = (population_area_trends, population_growth_extremes, population_leaders_report)
