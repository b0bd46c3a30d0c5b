"""Jobs that ingest CSV files and export tables as CSV.

Input is read from the file tables in the data directory or, if ``csv_dir`` is set, from the files
in its ``entries``, ``regions`` and ``hosts`` subdirectories, any of which may be missing.
"""

import logging
import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from rostrum.operators.filters import filter_equals
from rostrum.plans import deliveries, upkeep
from rostrum.plans.archive import Archive
from rostrum.session import run_concurrently
from rostrum.sources import filesystem, schemas
from rostrum.sources.checkpoints import checkpoint
from rostrum.sources.csv_files import parse_landing_files, read_landing_files
from rostrum.sources.tables import scan_table
from rostrum.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SCHEMAS = {
    "entries": schemas.ENTRIES,
    "regions": schemas.REGIONS,
    "hosts": schemas.HOSTS,
}


def load_entry_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load entry files into ``delivered_entries``, quarantining malformed records."""
    return _load_and_read(Warehouse(spark, warehouse_dir), data_dir, csv_dir, "entries")


def load_region_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load updates to the committee lookup table into ``delivered_regions``."""
    return _load_and_read(Warehouse(spark, warehouse_dir), data_dir, csv_dir, "regions")


def load_host_city_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load updates to the host city lookup table into ``delivered_hosts``."""
    return _load_and_read(Warehouse(spark, warehouse_dir), data_dir, csv_dir, "hosts")


def ingest_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
    earlier_lists: bool = True,
) -> DataFrame:
    """Ingest entry files and lookup updates, then build and write the clean table.

    Updates are merged with the two lookup tables in the data directory, or used on their own if
    ``earlier_lists`` is false. The results go to ``updated_regions`` and ``updated_hosts``.
    """
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_tasks = [
        partial(_load, warehouse, data_dir, csv_dir, kind) for kind in _SCHEMAS
    ]
    _, regions, hosts = run_concurrently(spark, *load_tasks)
    if earlier_lists:
        regions = regions.unionByName(archive.regions, allowMissingColumns=True)
        hosts = hosts.unionByName(archive.hosts, allowMissingColumns=True)
    regions = warehouse.materialize(
        deliveries.latest_committees(regions), "updated_regions"
    )
    hosts = warehouse.materialize(hosts.select(*schemas.HOSTS.names), "updated_hosts")
    entries = warehouse.table("delivered_entries").read().drop("file_name")
    log.info(
        "rows per stage: %s",
        upkeep.build_all_stages(entries, regions, hosts, warehouse),
    )
    return warehouse.table(upkeep.CLEAN).read()


def entry_file_audit(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Reconcile record counts for each entry file and detect duplicate files."""
    return deliveries.audit_files(
        _read_delivery_files(spark, data_dir, csv_dir, "entries"), schemas.ENTRIES
    )


def infer_entry_file_types(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer the type of each field in the entry files from all of its values."""
    files = _read_delivery_files(spark, data_dir, csv_dir, "entries")
    return deliveries.infer_field_types(files, len(schemas.ENTRIES))


def export_joined_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the joined entries as CSV files and read them back."""
    return Warehouse(spark, warehouse_dir).export(
        Archive(spark, data_dir).joined(), upkeep.JOINED
    )


def export_clean_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the clean entries as CSV files and read them back."""
    return Warehouse(spark, warehouse_dir).export(
        Archive(spark, data_dir).clean(), upkeep.CLEAN
    )


def _read_delivery_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None, kind: str
) -> DataFrame:
    if csv_dir is None and kind == "entries":
        return scan_table(spark, data_dir, "entry_files")
    if csv_dir is None:
        return filter_equals(
            scan_table(spark, data_dir, "lookup_files"), "list_kind", kind
        )
    if not filesystem.glob(spark, posixpath.join(csv_dir, f"{{{','.join(_SCHEMAS)}}}")):
        raise FileNotFoundError(
            f"{csv_dir} has none of the subfolders {', '.join(_SCHEMAS)}"
        )
    return read_landing_files(
        spark, filesystem.glob(spark, posixpath.join(csv_dir, kind))
    )


def _load(
    warehouse: Warehouse, data_dir: str, csv_dir: str | None, kind: str
) -> DataFrame:
    """Parse the files once and return the valid records with their ``record_no``.

    Valid records are written to ``delivered_<kind>``. Invalid records are written to
    ``delivered_<kind>_rejected`` with the rejection reason.
    """
    schema = _SCHEMAS[kind]
    is_valid = isnull("problem")
    parsed = parse_landing_files(
        _read_delivery_files(warehouse.spark, data_dir, csv_dir, kind), schema
    )
    records = checkpoint(parsed.withColumn("record", when(~is_valid, col("record"))))
    accepted = records.filter(is_valid)
    rejected = records.filter(~is_valid).select(
        "file_name", "record_no", "problem", "record"
    )
    table_name = f"delivered_{kind}"
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.table(table_name).replace,
            accepted.select("file_name", *schema.names),
        ),
        partial(warehouse.table(f"{table_name}_rejected").replace, rejected),
    )
    return accepted


def _load_and_read(
    warehouse: Warehouse, data_dir: str, csv_dir: str | None, kind: str
) -> DataFrame:
    _load(warehouse, data_dir, csv_dir, kind)
    return warehouse.table(f"delivered_{kind}").read()
