"""Queries for hot-key detection and skew joins on traffic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from pairscope.functions.arithmetic import utc_day
from pairscope.functions.vectors import is_finite
from pairscope.jobs.join import JoinInput, run_join
from pairscope.operators import hot_keys, skew
from pairscope.plans.inputs import SEED
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.tables import SCHEMAS, read_table, table_path

# Midpoint between the share that must be reported (0.5%) and the share that must not be (0.3%).
HEAVY_HITTER_SHARE = 0.004


def skew_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join impressions to site records using the join job and return its stored output."""

    def build_join_input(table: str, *columns: str) -> JoinInput:
        return JoinInput(table_path(data_dir, table), SCHEMAS[table], columns)

    impressions = build_join_input("impressions", "site", "imp_id", "ts", "ip", "agent")
    records = build_join_input(
        "site_records", "site", "slot AS record_slot", "category", "tags"
    )
    return run_join(
        spark, impressions, records, ["site"], new_temp_path(spark, "joined")
    ).rows


VIEWS_WITH_RECORDS_SQL = """
SELECT i.site, imp_id, ts, ip, agent, r.slot AS record_slot, category, tags
FROM impressions i JOIN site_records r ON i.site IS NOT DISTINCT FROM r.site
"""


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites with more than 1,000 impressions and their exact counts."""
    return _find_frequent_sites(spark, data_dir).table()


FREQUENT_SITES_SQL = """
SELECT site, count(*) AS n_rows FROM impressions GROUP BY site HAVING count(*) > 1000
"""


def frequent_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs and sites by share of impressions, without counting rare values."""
    impressions_df = read_table(spark, data_dir, "impressions")
    frequent_df = hot_keys.find_frequent_values(
        impressions_df, ["ip", "site"], HEAVY_HITTER_SHARE
    )
    return frequent_df.withColumnRenamed("n_rows", "estimate")


HEAVY_VALUES_SQL = f"""
SELECT key_column, key_value, count(*) AS estimate
FROM (
    SELECT 'ip' AS key_column, ip AS key_value FROM impressions
    UNION ALL
    SELECT 'site', site FROM impressions
)
GROUP BY ALL
HAVING count(*) > {HEAVY_HITTER_SHARE} * (SELECT count(*) FROM impressions)
"""


def salt_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a salt to each impression, distributing hot sites across salt buckets."""
    impressions_df = read_table(spark, data_dir, "impressions").select("imp_id", "site")
    return skew.salt_hot_keys(
        impressions_df,
        _find_frequent_sites(spark, data_dir),
        salt_by=["imp_id"],
        seed=SEED,
    )


def replicate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all site records, replicating those of hot sites once per salt bucket."""
    records_df = read_table(spark, data_dir, "site_records")
    replicated_df = skew.replicate_hot_keys(
        records_df, _find_frequent_sites(spark, data_dir)
    )
    return replicated_df.select("site", "salt", "slot", "category", "floor_micros")


REPLICATED_RECORDS_SQL = f"""
SELECT r.site, unnest(range(if(n_rows IS NULL, 1, 1000)))::INT AS salt, slot, category, floor_micros
FROM site_records r LEFT JOIN ({FREQUENT_SITES_SQL}) h ON r.site IS NOT DISTINCT FROM h.site
"""


def join_size_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-site size of the impressions-to-records join from row counts alone."""
    impressions_df, records_df = (
        read_table(spark, data_dir, t) for t in ("impressions", "site_records")
    )
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    is_hot = left_rows > hot_keys.FREQUENT_THRESHOLD
    return hot_keys.count_rows_per_key(
        impressions_df, records_df, ["site"]
    ).withColumns(
        {
            "joined_rows": left_rows * right_rows,
            "hot": is_hot,
            "copied_rows": when(is_hot, right_rows * skew.SALT_BUCKETS).otherwise(
                right_rows
            ),
        }
    )


JOIN_SIZES_SQL = """
SELECT site, count(view) AS left_rows, count(record) AS right_rows,
       left_rows * right_rows AS joined_rows, left_rows > 1000 AS hot,
       right_rows * if(hot, 1000, 1) AS copied_rows
FROM (
    SELECT site, 1 AS view, NULL AS record FROM impressions
    UNION ALL
    SELECT site, NULL, 1 FROM site_records
)
GROUP BY site
"""


def skew_join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join impressions to floor prices on the composite key (site, slot)."""
    keys = ["site", "slot"]
    impressions_df = read_table(spark, data_dir, "impressions").select(
        *keys, "imp_id", "cost_micros"
    )
    records_df = read_table(spark, data_dir, "site_records").select(
        *keys, "category", "floor_micros"
    )
    return skew.skew_join(impressions_df, records_df, keys)


VIEWS_WITH_FLOORS_SQL = """
SELECT i.site, i.slot, imp_id, cost_micros, category, floor_micros
FROM impressions i JOIN site_records r
  ON i.site IS NOT DISTINCT FROM r.site AND i.slot IS NOT DISTINCT FROM r.slot
"""


def skew_join_sites_and_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich impressions with site categories and IP registry attributes."""
    impressions_df = read_table(spark, data_dir, "impressions").select(
        "imp_id", "ip", "site"
    )
    sites_df = read_table(spark, data_dir, "site_records").select("site", "category")
    ips_df = read_table(spark, data_dir, "ip_records")
    return skew.skew_join(
        skew.skew_join(impressions_df, sites_df, ["site"]),
        ips_df,
        ["ip"],
        count_in=impressions_df,
    )


ENRICHED_VIEWS_SQL = """
SELECT imp_id, i.ip, i.site, category, network, kind, geo
FROM impressions i
JOIN site_records s ON i.site IS NOT DISTINCT FROM s.site
JOIN ip_records a ON i.ip IS NOT DISTINCT FROM a.ip
"""


def skew_join_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate joined row count, distinct IPs and cost by category and UTC day.

    Both sides are pre-aggregated and their counts multiplied after the join, which avoids row
    explosion from repeated impressions and site records.
    """
    impressions_df = read_table(spark, data_dir, "impressions")
    daily_totals_df = impressions_df.groupBy(
        "site", utc_day("ts").alias("day"), "ip"
    ).agg(count("*").alias("n_views"), F.sum("cost_micros").alias("cost"))
    categories_df = (
        read_table(spark, data_dir, "site_records")
        .groupBy("site", "category")
        .agg(count("*").alias("n_records"))
    )
    return (
        skew.skew_join(
            daily_totals_df, categories_df, ["site"], count_in=impressions_df
        )
        .groupBy("category", "day")
        .agg(
            F.sum(col("n_views") * col("n_records")).alias("n_rows"),
            count_distinct("ip").alias("n_ips"),
            F.sum(col("cost") * col("n_records")).alias("cost_micros"),
        )
    )


CATEGORY_TOTALS_SQL = """
SELECT category, timezone('UTC', ts)::DATE AS day, count(*) AS n_rows,
       count(DISTINCT ip) AS n_ips, sum(cost_micros)::BIGINT AS cost_micros
FROM impressions i JOIN site_records r ON i.site IS NOT DISTINCT FROM r.site
GROUP BY ALL
"""


def segment_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events and value by market segment. Users with over 70 events get up to 8 salts."""
    events_df = read_table(spark, data_dir, "events").select(
        "event_id", "user_id", "value"
    )
    customers_df = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("user_id"), "c_mktsegment"
    )
    hot_users = hot_keys.find_hot_keys(events_df, ["user_id"], threshold=70)
    return (
        skew.salted_join(events_df, customers_df, hot_users, spread=8, null_safe=False)
        .groupBy("c_mktsegment")
        .agg(
            count("*").alias("n_events"),
            F.sum(when(is_finite("value"), col("value"))).alias("total_value"),
        )
    )


SEGMENT_TOTALS_SQL = """
SELECT c_mktsegment, count(*) AS n_events, sum(value) FILTER (isfinite(value)) AS total_value
FROM events JOIN customer ON user_id = c_custkey
GROUP BY c_mktsegment
"""


def _find_frequent_sites(spark: SparkSession, data_dir: str) -> hot_keys.HotKeys:
    impressions_df = read_table(spark, data_dir, "impressions")
    return hot_keys.find_hot_keys(impressions_df, ["site"], hot_keys.FREQUENT_THRESHOLD)
