"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per athlete per event entered. Age, height and weight arrive as free text.
ENTRIES = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", StringType()),
        StructField("height", StringType()),
        StructField("weight", StringType()),
        StructField("team", StringType()),
        StructField("noc", StringType()),
        StructField("games", StringType()),
        StructField("year", IntegerType()),
        StructField("season", StringType()),
        StructField("city", StringType()),
        StructField("sport", StringType()),
        StructField("event", StringType()),
        StructField("medal", StringType()),
    ]
)

# One row per committee (NOC) code; the code is unique and non-null.
REGIONS = StructType(
    [
        StructField("noc", StringType()),
        StructField("region", StringType()),
        StructField("notes", StringType()),
    ]
)

# One row per edition and host city; maintained manually.
HOSTS = StructType(
    [
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("continent", StringType()),
        StructField("summer", StringType()),
        StructField("winter", StringType()),
        StructField("year", IntegerType()),
        StructField("opening_ceremony", StringType()),
        StructField("closing_ceremony", StringType()),
    ]
)

# Messages that add, correct or withdraw an entry; rows with the same message_id are duplicates.
FEED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("change_kind", StringType()),
        *ENTRIES.fields,
    ]
)

# Delivered CSV files, one per row; all columns are non-null and file_name is unique.
ENTRY_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("content", StringType()),
    ]
)
LOOKUP_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("list_kind", StringType()),
        StructField("content", StringType()),
    ]
)

BY_TABLE = {
    "athlete_events": ENTRIES,
    "noc_regions": REGIONS,
    "host_cities": HOSTS,
    "entry_feed": FEED,
    "entry_files": ENTRY_FILES,
    "lookup_files": LOOKUP_FILES,
}

ENTRY_COLUMNS = tuple(ENTRIES.names)
