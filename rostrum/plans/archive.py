"""Preparation stages of a data directory as lazy DataFrames, for jobs that do not persist them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.functions.conditions import NA
from rostrum.operators.duplicates import drop_duplicates
from rostrum.operators.filters import filter_not_null
from rostrum.plans import preparation
from rostrum.plans.preparation import FINAL_COLUMNS, REGION_RULES
from rostrum.sources.schemas import ENTRY_COLUMNS
from rostrum.sources.tables import scan_table


class Archive:
    """The raw entries and two lookup tables in ``data_dir``, and the stages derived from them.

    The deduplicated stages drop duplicates before joining the lookups. Each NOC code maps to one
    region, so the result is the same as joining first, with less data to shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def entries(self) -> DataFrame:
        """The raw entries."""
        return scan_table(self.spark, self.data_dir, "athlete_events")

    @cached_property
    def regions(self) -> DataFrame:
        """The NOC-to-region lookup table."""
        return scan_table(self.spark, self.data_dir, "noc_regions")

    @cached_property
    def hosts(self) -> DataFrame:
        """The host city lookup table."""
        return scan_table(self.spark, self.data_dir, "host_cities")

    def of(self, entries: DataFrame) -> "Archive":
        """Return an archive of the given raw entries. Filters on raw columns are pushed down."""
        subset = Archive(self.spark, self.data_dir)
        subset.entries = entries
        return subset

    def of_medalists(self) -> "Archive":
        """Return an archive of the entries whose medal is non-null after cleaning."""
        return self.of(
            filter_not_null(self.entries, "medal").filter(col("medal") != NA)
        )

    def host_countries(self) -> DataFrame:
        """Return the city-to-country lookup."""
        return preparation.host_countries(self.hosts)

    def joined(self) -> DataFrame:
        """Return the joined stage."""
        return preparation.join_lookups(
            self.entries, self.regions, self.host_countries()
        )

    def conformed(self) -> DataFrame:
        """Return the conformed stage."""
        return preparation.conform(self.joined())

    def distinct(self, *columns: str) -> DataFrame:
        """Return the distinct stage. Pass ``columns`` to prune the others before the shuffle."""
        columns = columns or FINAL_COLUMNS
        needs_regions = "region" in columns or "notes" in columns
        required = {*columns, "city"}
        if needs_regions:
            required |= {"noc", *[rule.column for rule in REGION_RULES]}
        df = drop_duplicates(
            self.entries, [name for name in ENTRY_COLUMNS if name in required]
        )
        if needs_regions:
            df = preparation.with_region(df, self.regions)
        return preparation.with_host_country(df, self.hosts).select(*columns)

    def clean(self, *columns: str) -> DataFrame:
        """Return the clean stage, optionally limited to ``columns``."""
        return preparation.clean(self.distinct(*columns))


def read_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw entries in ``data_dir``, for jobs that need no lookup tables."""
    return Archive(spark, data_dir).entries
