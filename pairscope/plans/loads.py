"""Load score and membership file deliveries into typed tables."""

from __future__ import annotations

import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from pairscope.jobs.current_scores import get_current_scores_table, merge_deliveries
from pairscope.jobs.loading import folder_number, load_deliveries, load_with_schema_file
from pairscope.plans.inputs import decimal_sql, prepare_delivery_files, integer_sql
from pairscope.runtime.concurrency import run_concurrently
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.delimited import MEMBERSHIP, SCORES, SCORES_SCHEMA_FILE
from pairscope.sources.load_targets import NamedTable
from pairscope.sources.tables import read_table

MAX_BAD_LINES = 10

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"\t][^\t]*|)'
_LINE_PATTERN = r"\t".join([_FIELD_PATTERN] * 4)

PARSED_SCORE_LINES_SQL = f"""(
    SELECT delivery_id, file_name, texts[1] AS ip, texts[2] AS site,
           {integer_sql("texts[3]")} AS num, {decimal_sql("texts[4]")} AS dot,
           NOT regexp_full_match(line, '{_LINE_PATTERN}')
               OR (texts[3] IS NOT NULL AND num IS NULL)
               OR (texts[4] IS NOT NULL AND dot IS NULL) AS bad
    FROM (
        SELECT *, list_transform(
            [found.a, found.b, found.c, found.d],
            lambda t: nullif(if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), t), '')
        ) AS texts
        FROM (
            SELECT *, regexp_extract(line, '^{_LINE_PATTERN}$', ['a', 'b', 'c', 'd']) AS found
            FROM score_lines
            WHERE starts_with(file_name, 'part-') AND line <> ''
        )
    )
)"""


def load_table_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the score table, rejecting any delivery with a malformed line."""
    table_path = new_temp_path(spark, "scores")
    input_glob = prepare_delivery_files(spark, data_dir, "score_lines")
    with resources.as_file(SCORES_SCHEMA_FILE) as schema_file:
        schema_uri = schema_file.resolve().as_uri()
        return load_with_schema_file(
            spark, table_path, input_glob, schema_uri, delivery_id=folder_number()
        ).table


LOADED_SCORES_SQL = f"""
SELECT delivery_id, ip, site, num, dot
FROM {PARSED_SCORE_LINES_SQL}
QUALIFY NOT bool_or(bad) OVER (PARTITION BY delivery_id)
"""


def load_table_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the membership table, rejecting any delivery with a malformed line."""
    table_path = new_temp_path(spark, "membership")
    input_glob = prepare_delivery_files(spark, data_dir, "member_lines")
    return load_deliveries(
        spark, table_path, input_glob, MEMBERSHIP, folder_number()
    ).table


LOADED_MEMBERSHIP_SQL = f"""
SELECT delivery_id, site, num, cluster
FROM (
    SELECT delivery_id, nullif(texts[1], '') AS site,
           {integer_sql("texts[2]")} AS num, {integer_sql("texts[3]")} AS cluster,
           len(texts) <> 3
               OR (texts[2] <> '' AND num IS NULL)
               OR (texts[3] <> '' AND cluster IS NULL) AS bad
    FROM (SELECT *, string_split(line, chr(9)) AS texts FROM member_lines)
    WHERE starts_with(file_name, 'part-') AND line <> ''
)
QUALIFY NOT bool_or(bad) OVER (PARTITION BY delivery_id)
"""


def load_table_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load score deliveries with at most ten malformed lines each and report on every delivery.

    All malformed lines are quarantined. ``n_loaded`` is computed from the loaded table.
    """
    output_dir = new_temp_path(spark, "scores")
    load_result = load_deliveries(
        spark,
        f"{output_dir}/table",
        prepare_delivery_files(spark, data_dir, "score_lines"),
        SCORES,
        folder_number(),
        MAX_BAD_LINES,
        quarantine=f"{output_dir}/quarantine",
    )
    row_counts = load_result.table.groupBy("delivery_id").agg(
        count("*").alias("n_loaded")
    )
    return (
        read_table(spark, data_dir, "score_lines")
        .select("delivery_id")
        .distinct()
        .join(load_result.verdicts, "delivery_id", "left")
        .join(row_counts, "delivery_id", "left")
        .select("delivery_id", "n_lines", "n_bad", "accepted", "n_loaded")
        .fillna({"n_lines": 0, "n_bad": 0, "accepted": True, "n_loaded": 0})
    )


DELIVERY_REPORT_SQL = f"""
SELECT delivery_id, count(bad) AS n_lines, count(*) FILTER (bad) AS n_bad,
       n_bad <= {MAX_BAD_LINES} AS accepted, if(accepted, n_lines - n_bad, 0) AS n_loaded
FROM (SELECT DISTINCT delivery_id FROM score_lines)
LEFT JOIN {PARSED_SCORE_LINES_SQL} USING (delivery_id)
GROUP BY delivery_id
"""


def load_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scores and members into a new catalog namespace and summarize each delivery.

    Counts and totals are computed by reading each table back through the catalog.
    """
    namespace = f"results_{uuid.uuid4().hex}"
    location = new_temp_path(spark, "namespace")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{escaped_location}'")
    sources = {
        "scores": ("score_lines", SCORES),
        "members": ("member_lines", MEMBERSHIP),
    }

    def load_and_summarize(name: str) -> DataFrame:
        (source, table_format), table = sources[name], NamedTable(
            spark, f"{namespace}.{name}"
        )
        input_glob = prepare_delivery_files(spark, data_dir, source)
        validation_results = load_deliveries(
            spark, table, input_glob, table_format, folder_number()
        ).verdicts
        aggregates = {
            "n_rows": count("*"),
            "n_sites": count_distinct("site"),
            "total_num": F.sum(col("num").cast("decimal(38, 0)")),
        }
        by_delivery = spark.table(table.name).groupBy("delivery_id")
        return (
            read_table(spark, data_dir, source)
            .select("delivery_id")
            .distinct()
            .join(validation_results, "delivery_id", "left")
            .join(
                by_delivery.agg(*aggregates.values()).toDF("delivery_id", *aggregates),
                "delivery_id",
                "left",
            )
            .select(
                lit(name).alias("table_name"), "delivery_id", "accepted", *aggregates
            )
            .fillna({"accepted": True, **dict.fromkeys(aggregates, 0)})
        )

    scores, members = run_concurrently(spark, load_and_summarize, sources)
    return scores.union(members)


def _table_report_sql(name: str, source: str, loaded_sql: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, delivery_id, count(loaded.delivery_id) = n_lines AS accepted,
           count(loaded.delivery_id) AS n_rows, count(DISTINCT site) AS n_sites,
           coalesce(sum(num), 0)::DECIMAL(38, 0) AS total_num
    FROM (
        SELECT delivery_id, count(*) FILTER (file_name LIKE 'part-%' AND line <> '') AS n_lines
        FROM {source}
        GROUP BY delivery_id
    )
    LEFT JOIN ({loaded_sql}) loaded USING (delivery_id)
    GROUP BY delivery_id, n_lines"""


NAMED_TABLE_REPORT_SQL = f"""
{_table_report_sql("scores", "score_lines", LOADED_SCORES_SQL)}
UNION ALL
{_table_report_sql("members", "member_lines", LOADED_MEMBERSHIP_SQL)}
"""


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries in two batches and return the latest score for each pair."""
    scores = load_table_strict(spark, data_dir)
    table = get_current_scores_table(spark, new_temp_path(spark, "current-scores"))
    mean_delivery_id = scores.agg(avg("delivery_id")).first()[0] or 0
    merge_deliveries(table, scores.filter(col("delivery_id") <= mean_delivery_id))
    merge_deliveries(table, scores.filter(col("delivery_id") > mean_delivery_id))
    return table.read()


CURRENT_SCORES_SQL = f"""
SELECT ip, site, num, dot, delivery_id,
       min(delivery_id) OVER (PARTITION BY ip, site) AS first_delivery_id
FROM ({LOADED_SCORES_SQL})
WHERE ip IS NOT NULL AND site IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ip, site ORDER BY delivery_id DESC, num DESC NULLS LAST, dot DESC NULLS LAST
) = 1
"""
