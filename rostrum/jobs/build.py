"""Jobs that materialize the preparation stages and published analyses. Reruns overwrite output."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from rostrum.operators.duplicates import drop_duplicates
from rostrum.operators.gaps import null_counts
from rostrum.operators.layout import (
    partition_count,
    partition_profile,
    repartition_table,
)
from rostrum.operators.profile import column_profile
from rostrum.operators.reshape import fan_out, create_small_dataframe, union_all
from rostrum.plans import analyses, preparation, upkeep
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.session import run_concurrently
from rostrum.sources.catalog import qualified
from rostrum.sources.checkpoints import checkpoint
from rostrum.sources.tables import register_table, create_temp_view
from rostrum.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

REPARTITIONED_VIEW = "clean_entries_spread"


def snapshot_entries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Write a snapshot of the raw entries to ``entries_snapshot``."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.materialize(
        read_raw_entries(spark, data_dir), "entries_snapshot", format
    )


def build_host_countries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the lookup table that maps host cities to countries."""
    countries_df = Archive(spark, data_dir).host_countries()
    return Warehouse(spark, warehouse_dir).materialize(
        countries_df, upkeep.HOST_COUNTRIES
    )


def build_joined_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the host country lookup, then raw entries joined to region, notes and country."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    countries_df = warehouse.materialize(
        archive.host_countries(), upkeep.HOST_COUNTRIES
    )
    joined_df = preparation.join_lookups(archive.entries, archive.regions, countries_df)
    return warehouse.materialize(joined_df, upkeep.JOINED)


def build_conformed_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize joined entries with standardized regions and countries, in final column order."""
    conformed_df = Archive(spark, data_dir).conformed()
    return Warehouse(spark, warehouse_dir).materialize(conformed_df, upkeep.CONFORMED)


def build_distinct_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the conformed entries with exact duplicates removed."""
    distinct_df = Archive(spark, data_dir).distinct()
    return Warehouse(spark, warehouse_dir).materialize(distinct_df, upkeep.DISTINCT)


def build_clean_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the preparation pipeline, materializing every stage, and return the clean table."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    row_counts = upkeep.build_all_stages(
        archive.entries, archive.regions, archive.hosts, warehouse
    )
    log.info("rows per stage: %s", row_counts)
    return warehouse.table(upkeep.CLEAN).read()


def build_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str = "default",
    format: str = "parquet",
) -> DataFrame:
    """Register the input and stage tables in the SQL catalog and profile their columns.

    Also replaces 'NA' sentinels with null in the conformed and distinct tables. Per-column null
    counts are taken before and after that update, both times by reading through the catalog.
    """
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir, database)
    write = partial(warehouse.materialize, format=format)
    input_tables = ["athlete_events", "noc_regions", "host_cities"]
    for name in input_tables:
        register_table(spark, data_dir, name, database)
    countries_df = write(archive.host_countries(), upkeep.HOST_COUNTRIES)
    joined_df = preparation.join_lookups(archive.entries, archive.regions, countries_df)
    conformed_df = write(
        preparation.conform(write(joined_df, upkeep.JOINED)), upkeep.CONFORMED
    )
    write(
        preparation.clean(write(drop_duplicates(conformed_df), upkeep.DISTINCT)),
        upkeep.CLEAN,
    )

    def profile_tables(*names: str) -> DataFrame:
        profiles = {
            name: column_profile(spark.table(qualified(database, name)))
            for name in names
        }
        tagged_dfs = [
            df.withColumn("table_name", lit(name)) for name, df in profiles.items()
        ]
        return checkpoint(
            union_all(tagged_dfs).withColumn("n_null", expr("n_rows - non_null"))
        )

    updated_tables = [upkeep.CONFORMED, upkeep.DISTINCT]
    before_df = profile_tables(*updated_tables).select(
        "table_name", "col_name", col("n_null").alias("earlier")
    )
    for name in updated_tables:
        table = warehouse.table(name, format)
        table.schema = conformed_df.schema
        upkeep.clear_stored_sentinels(table)
    after_df = profile_tables(
        *input_tables,
        upkeep.HOST_COUNTRIES,
        upkeep.JOINED,
        *updated_tables,
        upkeep.CLEAN,
    )
    return after_df.join(before_df, ["table_name", "col_name"], "left").select(
        "table_name",
        "col_name",
        "col_no",
        "data_type",
        "n_rows",
        coalesce("earlier", "n_null").alias("null_before"),
        col("n_null").alias("null_after"),
    )


def clear_sentinels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the conformed and distinct tables, nullify their 'NA' sentinels, and report counts."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    conformed = warehouse.table(upkeep.CONFORMED)
    distinct = warehouse.table(upkeep.DISTINCT)
    reports = run_concurrently(
        spark,
        partial(
            _write_and_nullify_sentinels, "conformed", archive.conformed(), conformed
        ),
        partial(_write_and_nullify_sentinels, "distinct", archive.distinct(), distinct),
    )
    return union_all(reports)


def publish_analyses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the clean table and all 24 standard analyses; return row counts per analysis."""
    warehouse = Warehouse(spark, warehouse_dir)
    clean_df = warehouse.materialize(Archive(spark, data_dir).clean(), upkeep.CLEAN)
    row_counts = upkeep.publish_analyses(clean_df, warehouse)
    return create_small_dataframe(
        spark, list(row_counts.items()), "result_name string, n_rows bigint"
    )


def repartition_clean_entries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_partitions: int = 4,
) -> DataFrame:
    """Repartition the clean table evenly and return its partition profile.

    The repartitioned data is exposed as the temp view ``clean_entries_spread``.
    """
    table = Warehouse(spark, warehouse_dir).table(upkeep.CLEAN)
    total_rows = table.replace(Archive(spark, data_dir).clean())
    clean_df = table.read()
    repartitioned_df = create_temp_view(
        repartition_table(clean_df, n_partitions), REPARTITIONED_VIEW
    )
    partitions_before, partitions_after, counts_match = run_concurrently(
        spark,
        partial(partition_count, clean_df),
        partial(partition_count, repartitioned_df),
        partial(_event_counts_match, clean_df, repartitioned_df),
    )
    log.info(
        "%s: %d partitions, spread over %d",
        table.name,
        partitions_before,
        partitions_after,
    )
    if not counts_match:
        raise RuntimeError(
            f"entries per event differ between {table.name} and {REPARTITIONED_VIEW}"
        )
    return partition_profile(repartitioned_df).withColumn(
        "total_rows", lit(total_rows).cast("bigint")
    )


def _write_and_nullify_sentinels(
    stage: str, rows: DataFrame, table: Table
) -> DataFrame:
    n_rows = table.replace(rows)
    cleared_counts = upkeep.clear_stored_sentinels(table)
    return fan_out(
        null_counts(table.read(), list(cleared_counts)),
        [
            {
                "stage": stage,
                "col_name": column,
                "n_rows": lit(n_rows).cast("bigint"),
                "n_cleared": lit(count).cast("bigint"),
                "n_null": col(column),
            }
            for column, count in cleared_counts.items()
        ],
    )


def _event_counts_match(first: DataFrame, second: DataFrame) -> bool:
    counts_df = union_all(map(analyses.entries_per_event, (first, second)))
    occurrences_df = counts_df.groupBy(*counts_df.columns).agg(
        F.count("*").alias("n_sides")
    )
    return occurrences_df.filter(col("n_sides") != 2).isEmpty()
