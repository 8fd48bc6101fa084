"""Serving-table rules and writes: conform rows, append with ids, reload, upsert.

The serving tables (``alerts``, ``event_counts``) require non-NULL keys, bounded
string lengths and 32-bit counts. ``conform_*`` flags each row with ``valid``
and the first failing ``reason`` instead of letting one bad row fail a whole
write; ``split`` separates the two sides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.schema import ACTION_MAX, ALERT_IP_MAX, ALERT_RULE_MAX, INT32_MAX, SEVERITY_MAX


def _flag(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    reason = None
    for failed, name in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return df.withColumn("valid", reason.isNull()).withColumn("reason", reason)


def conform_alerts(alerts: DataFrame) -> DataFrame:
    """Flag alert rows the alerts table would reject.

    Checks, in order: NULL ip, ip over 64 characters, then NULL window bounds,
    rule or severity over their lengths, and a count outside 32 bits.
    """
    checks = [
        (F.col("ip").isNull(), "null_ip"),
        (F.length("ip") > ALERT_IP_MAX, "ip_too_long"),
        (F.col("window_start").isNull() | F.col("window_end").isNull(), "null_window"),
        (F.col("rule").isNull() | (F.length("rule") > ALERT_RULE_MAX), "bad_rule"),
        (F.col("severity").isNull() | (F.length("severity") > SEVERITY_MAX), "bad_severity"),
        (F.col("count").isNull() | (F.col("count") > INT32_MAX), "count_overflow"),
    ]
    return _flag(alerts, checks)


def conform_event_counts(counts: DataFrame) -> DataFrame:
    """Flag count rows the event_counts table would reject.

    Checks, in order: NULL action, action over 32 characters, then NULL window
    bounds and a count outside 32 bits.
    """
    checks = [
        (F.col("action").isNull(), "null_action"),
        (F.length("action") > ACTION_MAX, "action_too_long"),
        (F.col("window_start").isNull() | F.col("window_end").isNull(), "null_window"),
        (F.col("count").isNull() | (F.col("count") > INT32_MAX), "count_overflow"),
    ]
    return _flag(counts, checks)


def split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the flag columns, rejected rows with their reason)."""
    valid = flagged.where(F.col("valid")).drop("valid", "reason")
    rejected = flagged.where(~F.col("valid"))
    return valid, rejected


def for_table(rows: DataFrame, columns: list[str], int_count: bool = True) -> DataFrame:
    """Rows shaped for a serving table: its columns, with ``count`` as a 32-bit int."""
    out = rows.select(*columns)
    if int_count and "count" in columns:
        out = out.withColumn("count", F.col("count").cast("int"))
    return out


def with_ids(rows: DataFrame, first_id: int, created_at: Column | None = None) -> DataFrame:
    """Assign fresh ids from ``first_id`` upward and an insert time.

    Ids are unique and at least ``first_id`` but not dense: each task numbers
    its own rows (``monotonically_increasing_id``), so no step gathers the rows
    in one place to number them.
    """
    stamp = created_at if created_at is not None else F.current_timestamp()
    return rows.withColumn("id", F.monotonically_increasing_id() + F.lit(first_id)).withColumn(
        "created_at", F.coalesce(F.col("created_at"), stamp) if "created_at" in rows.columns else stamp
    )


def next_id(table: DataFrame) -> int:
    """One past the greatest id in a table (1 for an empty table)."""
    top = table.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def append_parquet(spark: SparkSession, table_path: str, rows: DataFrame, columns: list[str]) -> None:
    """Append rows to a Parquet serving table, as a database with a serial id would.

    Existing files are never rewritten; new rows get ids above the current
    maximum and the write time as ``created_at``.
    """
    existing = spark.read.parquet(table_path)
    start = next_id(existing)
    new = with_ids(rows, start)
    new.select(*columns).write.mode("append").parquet(table_path)


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to an existing database table; the database fills id and created_at."""
    rows.write.mode("append").jdbc(url, table, properties=properties or {})


def reload_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table's contents in one overwrite, keeping its definition."""
    rows.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})


def create_table(spark: SparkSession, name: str, like: DataFrame, location: str | None = None) -> None:
    """Create a catalog table with ``like``'s columns unless it exists.

    With ``location`` the table's files live there (an external table).
    """
    if spark.catalog.tableExists(name):
        return
    writer = like.limit(0).write.format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def reload_table(rows: DataFrame, name: str, conform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace a catalog table's rows in one ``INSERT OVERWRITE``; the table definition stays.

    ``created_at`` left NULL is filled with the load time; repeated rows stay.
    Columns are matched to the table by name. With ``conform``, one row that breaks
    the table's rules refuses the whole load, and the table keeps its rows.
    """
    if conform is not None:
        broken = conform(rows).where(~F.col("valid")).groupBy("reason").count().collect()
        if broken:
            raise ValueError(f"{name} refuses the load: " + ", ".join(f"{r['count']} x {r.reason}" for r in broken))
    spark = rows.sparkSession
    if "created_at" in rows.columns:
        rows = rows.withColumn("created_at", F.coalesce(F.col("created_at"), F.current_timestamp()))
    rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
