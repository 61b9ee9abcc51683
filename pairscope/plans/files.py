"""Queries that read, validate, compact and export the text files exchanged between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pairscope.functions.parsing import parse_integer
from pairscope.jobs.loading import folder_number
from pairscope.jobs.training import DEFAULT_ID
from pairscope.operators.batching import deal_files
from pairscope.operators.embeddings.training import SHARDED
from pairscope.plans.inputs import (
    PARSED_VECTOR_LINES_SQL,
    complete_sql,
    prepare_delivery_files,
    integer_sql,
    prepare_text_files,
)
from pairscope.runtime.sizing import repartition_small_input
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.pair_files import parse_pair_lines
from pairscope.sources.tables import STORED_DIM, read_table
from pairscope.sources.text import compact_files, read_lines
from pairscope.sources.vector_files import (
    parse_vector_lines,
    profile_vector_lines,
    write_vector_files,
)

_PAIR_COLUMNS = ("file_name", "line", "valid", "input_id", "label_id")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the ``part-*`` score files in each delivery."""
    lines_df = read_lines(spark, prepare_delivery_files(spark, data_dir, "score_lines"))
    return lines_df.select(folder_number().alias("delivery_id"), "file_name", "line")


DELIVERED_LINES_SQL = """
SELECT delivery_id, file_name, line FROM score_lines WHERE starts_with(file_name, 'part-')
"""


def scan_vectors_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the embedding files and flag invalid lines."""
    lines_df = read_lines(spark, prepare_text_files(spark, data_dir, "vector_lines"))
    parsed_df = parse_vector_lines(lines_df, STORED_DIM)
    return parsed_df.select("file_name", "site", "meta", "valid", "vector")


PARSED_VECTORS_SQL = f"""
SELECT file_name, site, meta, {complete_sql("p.vector")} AS valid,
       if(valid, p.vector, NULL) AS vector
FROM {PARSED_VECTOR_LINES_SQL} p
"""


def vector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile embedding lines by dimension to detect ragged, non-numeric and zero vectors."""
    return profile_vector_lines(
        repartition_small_input(read_table(spark, data_dir, "vector_lines"))
    )


VECTOR_PROFILE_SQL = f"""
SELECT dim, count(*) AS n_lines, count(*) FILTER (is_numeric) AS n_numeric,
       count(*) FILTER (is_numeric AND list_min(vector) = 0 AND list_max(vector) = 0) AS n_zero
FROM (
    SELECT vector, len(vector)::INT AS dim, dim > 0 AND list_count(vector) = dim AS is_numeric
    FROM {PARSED_VECTOR_LINES_SQL}
)
GROUP BY dim
"""


def scan_pairs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pair files, requiring both IDs for a line to be valid."""
    lines_df = read_lines(spark, prepare_text_files(spark, data_dir, "pair_lines"))
    return parse_pair_lines(lines_df).select(*_PAIR_COLUMNS)


STRICT_PAIRS_SQL = f"""
SELECT file_name, line, len(ids) = 2 AND list_count(ids) = 2 AS valid,
       if(valid, ids[1], NULL)::BIGINT AS input_id, if(valid, ids[2], NULL)::BIGINT AS label_id
FROM (
    SELECT *, list_transform(string_split(line, chr(9)), lambda t: {integer_sql("t", "INT")}) AS ids
    FROM pair_lines
)
"""


def scan_pairs_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pair files, defaulting empty fields to ID 1."""
    lines_df = read_lines(spark, prepare_text_files(spark, data_dir, "pair_lines"))
    return parse_pair_lines(lines_df, DEFAULT_ID).select(*_PAIR_COLUMNS, "n_defaulted")


DEFAULTED_PAIRS_SQL = f"""
SELECT file_name, line, len(ids) = 2 AND list_count(ids) = 2 AS valid,
       if(valid, ids[1], NULL)::BIGINT AS input_id, if(valid, ids[2], NULL)::BIGINT AS label_id,
       if(valid, len(list_filter(fields, lambda t: t = '')), NULL)::INT AS n_defaulted
FROM (
    SELECT *, list_transform(fields, lambda t: if(t = '', 1, {integer_sql("t", "INT")})) AS ids
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM pair_lines)
)
"""


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the pair files into a tenth as many and count occurrences of each output line."""
    output_path = new_temp_path(spark, "compacted")
    n_files = compact_files(
        spark, prepare_text_files(spark, data_dir, "pair_lines"), output_path
    )
    counts_df = (
        read_lines(spark, output_path).groupBy("line").agg(count("*").alias("copies"))
    )
    return counts_df.withColumn("n_files", lit(n_files))


def shard_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pair files round-robin to ten workers and return each line with its shard."""
    return deal_files(read_table(spark, data_dir, "pair_lines"), SHARDED.workers)


SHARDED_LINES_SQL = """
SELECT file_name, line_no, line, (dense_rank() OVER (ORDER BY file_name) - 1)::INT AS file_rank,
       file_rank % 10 AS shard
FROM pair_lines
"""


def export_embeddings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export site vectors and impression counts as embedding files, then read them back."""
    impressions_df = read_table(spark, data_dir, "impressions")
    counts_df = impressions_df.groupBy("site").agg(count("*").alias("num"))
    sites_df = read_table(spark, data_dir, "site_vectors").join(
        counts_df, "site", "left"
    )
    output_path = new_temp_path(spark, "site-embeddings")
    write_vector_files(sites_df.fillna({"num": 0}), output_path, STORED_DIM)
    lines_df = read_lines(spark, f"{output_path}/part-*")
    exported_df = parse_vector_lines(lines_df, STORED_DIM, "float", fail_fast=True)
    return exported_df.select("site", parse_integer(col("meta")).alias("num"), "vector")


EXPORTED_SITES_SQL = rf"""
SELECT site, (SELECT count(*) FROM impressions i WHERE i.site = s.site) AS num, vector
FROM site_vectors s
WHERE {complete_sql()} AND NOT regexp_matches(site, '[\t\n\r]')
"""
