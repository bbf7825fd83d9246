"""Jobs that ingest CSV files and the raw sales feed into typed tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from tillcast.operators.profiles import reconcile_tables
from tillcast.operators.series import SALE_KEYS
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.editions import publish_folder
from tillcast.sources.feed import (
    IGNORABLE_STATUSES,
    SALE_COLUMNS,
    VALID_STATUS,
    get_latest_versions,
    parse_feed,
    get_rejected_lines,
    get_valid_sales,
)
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import GROCERY_TABLES, SCHEMAS, read_table, table_path
from tillcast.sources.workspace import materialize, new_scratch_path


def export_csv_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str,
    tables: Sequence[str] = GROCERY_TABLES,
) -> None:
    """Export each table as CSV to a new directory named after the table."""
    exports = [
        partial(write_csv, read_table(spark, data_dir, name), f"{csv_dir}/{name}")
        for name in tables
    ]
    run_concurrently(spark, exports)


def load_csv_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str,
    tables: Sequence[str] = GROCERY_TABLES,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each CSV directory into a typed table in ``data_dir`` and return a per-column reconciliation report.

    ``headings`` maps column names to CSV headers where they differ, such as ``{"sale_date": "date"}``.
    Rerunning the load, even after an interruption, overwrites the tables it created previously.
    """

    def load_table(name: str) -> None:
        df = read_csv(spark, f"{csv_dir}/{name}", SCHEMAS[name], headings)
        publish_folder(spark, table_path(data_dir, name), df.write.parquet)

    run_concurrently(spark, [partial(load_table, name) for name in tables])
    return reconcile_tables(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def sales_feed_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid feed lines into the date-partitioned ``sales`` table and malformed lines into ``quarantine``.

    Lines are deduplicated by ``line_id``, so replaying a fully or partially ingested feed is idempotent. Returns the
    status of every stored line, plus this feed's header and empty lines, which are not stored.
    """
    output_dir = output_dir or new_scratch_path(spark, "feed_ingest")
    parsed = materialize(
        parse_feed(read_table(spark, data_dir, "sales_feed")), "parsed_feed"
    )
    sales = StoredTable(spark, f"{output_dir}/sales", partition_by="sale_date")
    quarantine = StoredTable(
        spark, f"{output_dir}/quarantine", partition_by="received_month"
    )
    sales.merge(get_valid_sales(parsed), _deduplicate_lines)
    quarantine.merge(get_rejected_lines(parsed), _deduplicate_lines)
    invalid = quarantine.read().select("line_id", col("reason").alias("status"))
    invalid = invalid.unionByName(
        parsed.filter(col("status").isin(*IGNORABLE_STATUSES)).select(
            "line_id", "status"
        )
    )
    valid = sales.read().select(
        "line_id", lit(VALID_STATUS).alias("status"), *SALE_COLUMNS
    )
    return valid.unionByName(invalid, allowMissingColumns=True)


def sales_feed_upsert(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving rows and corrections from the feed into a copy of the sales table, created on first run.

    Only the affected date partitions are rewritten, and only rows whose keys appear in the feed are compared.
    Each row records its source line, so replaying the same feed or an older one cannot change it again.
    ``origin`` indicates whether a row was ``kept``, ``updated`` or ``inserted``.
    """
    table = StoredTable(
        spark, table_dir or new_scratch_path(spark, "sales"), partition_by="sale_date"
    )
    if not table.exists():
        null_version_cols = {
            "line_id": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
        original = (
            read_table(spark, data_dir, "daily_sales")
            .distinct()
            .withColumns(null_version_cols)
        )
        table.replace(original.withColumn("in_original", lit(True)))
    changes = materialize(
        get_valid_sales(parse_feed(read_table(spark, data_dir, "sales_feed"))),
        "feed_sales",
    )
    table.merge(
        changes.withColumn("in_original", lit(False)),
        lambda versions: get_latest_versions(
            versions, bool_or("in_original").alias("in_original")
        ),
        keys=SALE_KEYS,
    )
    origin = (
        when(col("line_id").isNull(), "kept")
        .when(col("in_original"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(*SALE_COLUMNS, origin.alias("origin"))


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["line_id"])
