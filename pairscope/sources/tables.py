"""Explicit schemas and I/O helpers for the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscope.runtime.sizing import run_and_count_rows

# Dimension of the stored vectors and the supplied cluster centers.
STORED_DIM = 32

_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "impressions": (
        "imp_id bigint, ts timestamp, logged_at timestamp, ip string, site string, slot string,"
        " cost_micros bigint, agent string"
    ),
    "site_records": (
        "site string, slot string, category string, floor_micros bigint, tags array<string>"
    ),
    "ip_records": "ip string, network string, kind string, geo struct<country:string,town:string>",
    "pair_lines": _LINES_SCHEMA,
    "vector_lines": _LINES_SCHEMA,
    "score_lines": f"delivery_id bigint, {_LINES_SCHEMA}",
    "member_lines": f"delivery_id bigint, {_LINES_SCHEMA}",
    "ip_vectors": "input_id bigint, ip string, vector array<float>",
    "site_vectors": "label_id bigint, site string, vector array<float>, bias float",
    "id_pairs": "pair_id bigint, file_name string, input_id bigint, label_id bigint",
    "step_log": (
        "run_id bigint, task_index bigint, counter bigint, n_steps int, loss_sum double,"
        " elapsed_s double, ts timestamp"
    ),
    "audits": "audit_id bigint, side string, name string, is_automated boolean",
    "start_centers": "k bigint, cluster_no bigint, center array<double>",
    "events": "event_id bigint, user_id bigint, event_type string, value double",
    "customer": "c_custkey bigint, c_name string, c_mktsegment string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def append_rows(df: DataFrame, path: str) -> int:
    """Append ``df`` to the table at ``path`` (created if missing); return the rows-written count."""
    return run_and_count_rows(
        df, lambda counted_df: counted_df.write.mode("append").parquet(path)
    )
