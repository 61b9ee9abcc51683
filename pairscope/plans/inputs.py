"""Shared query inputs and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscope.operators.clustering.centers import (
    COSINE,
    Centers,
    collect_model,
    collect_models,
)
from pairscope.operators.embeddings.parameters import (
    stack_sides,
    filter_trainable_parameters,
)
from pairscope.runtime.sizing import repartition_small_input
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.tables import STORED_DIM, read_table
from pairscope.sources.text import unpack_files, unpacked_glob
from pairscope.sources.vector_files import parse_vector_lines

SEED = 0


def prepare_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack a table of lines into text files and return a glob matching all of them."""
    output_path = new_temp_path(spark, table)
    unpack_files(read_table(spark, data_dir, table), output_path)
    return unpacked_glob(output_path)


def prepare_delivery_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write one directory per delivery and return a glob matching the ``part-*`` data files."""
    output_path = new_temp_path(spark, table)
    unpack_files(read_table(spark, data_dir, table), output_path, ["delivery_id"])
    return unpacked_glob(output_path, ["delivery_id"], "part-*")


def read_valid_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``vector_lines`` and return the valid rows."""
    lines_df = repartition_small_input(read_table(spark, data_dir, "vector_lines"))
    return parse_vector_lines(lines_df, STORED_DIM).filter("valid")


def load_initial_centers(
    spark: SparkSession, data_dir: str, k: int, metric: str
) -> Centers:
    """Load the set of ``k`` initial cluster centers."""
    return collect_model(
        read_table(spark, data_dir, "start_centers"), k, STORED_DIM, metric
    )


def load_initial_center_sets(
    spark: SparkSession, data_dir: str, metric: str
) -> dict[int, Centers]:
    """Load all sets of initial cluster centers, keyed by ``k``."""
    return collect_models(
        read_table(spark, data_dir, "start_centers"), STORED_DIM, metric
    )


def read_embedding_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored model's IP and site embedding tables."""
    return read_table(spark, data_dir, "ip_vectors"), read_table(
        spark, data_dir, "site_vectors"
    )


def read_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parameter rows of the stored embedding model, including invalid ones."""
    return stack_sides(*read_embedding_tables(spark, data_dir))


def read_valid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the valid parameter rows of the stored embedding model."""
    return filter_trainable_parameters(
        read_stored_model(spark, data_dir).drop("name"), STORED_DIM
    )


def complete_sql(vector_col: str = "vector") -> str:
    """Build a SQL predicate that checks a vector has ``STORED_DIM`` values, all finite."""
    n_finite = f"len(list_filter({vector_col}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector_col}) = {STORED_DIM} AND {n_finite} = {STORED_DIM}, false)"


def integer_sql(expr: str, type_name: str = "BIGINT") -> str:
    """Build SQL that parses a string as an integer, returning null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
        f" THEN try_cast(trim({expr}) AS {type_name}) END"
    )


def decimal_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, returning null if invalid."""
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def points_sql(source: str, metric: str, vector_col: str = "vector") -> str:
    """Build SQL that keeps ``source`` rows with vectors valid for ``metric`` and adds ``point``."""
    point = f"list_filter({vector_col}::DOUBLE[], lambda x: isfinite(x))"
    base_query = (
        f"SELECT *, {point} AS point FROM {source} WHERE {complete_sql(vector_col)}"
    )
    if metric != COSINE:
        return f"({base_query})"
    return f"""(
        SELECT * REPLACE (list_transform(point, lambda x: x / norm) AS point)
        FROM (
            SELECT *, sqrt(list_sum(list_transform(point, lambda x: x * x))) AS norm FROM ({base_query})
        )
        WHERE norm > 0
    )"""


def centers_sql(metric: str, k: int | None = None) -> str:
    """Build SQL that selects the valid initial centers for ``k``, or for all sets if omitted."""
    source = (
        "start_centers" if k is None else f"(SELECT * FROM start_centers WHERE k = {k})"
    )
    return points_sql(source, metric, "center")


def nearest_sql(source: str, key: str, metric: str, k: int | None = None) -> str:
    """Build a brute-force nearest-center query that adds ``k``, ``cluster`` and ``distance``."""
    distance = (
        "1 - list_dot_product(p.point, c.point)"
        if metric == COSINE
        else "list_distance(p.point, c.point) ** 2"
    )
    return f"""(
        WITH points AS MATERIALIZED {points_sql(source, metric)}
        SELECT * FROM points JOIN (
            SELECT {key}, k, unnest(min({{'distance': {distance}, 'cluster': cluster_no}}))
            FROM points p, {centers_sql(metric, k)} c
            GROUP BY {key}, k
        ) USING ({key})
    )"""


PARSED_VECTOR_LINES_SQL = f"""(
    SELECT file_name, line_no, fields[1] AS site, fields[2] AS meta,
           list_transform(fields[3:], lambda t: {decimal_sql("t")}) AS vector
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM vector_lines)
)"""

STORED_MODEL_SQL = """(
    SELECT 'input' AS side, input_id AS id, ip AS name, vector, NULL::FLOAT AS bias FROM ip_vectors
    UNION ALL
    SELECT 'label', label_id, site, vector, bias FROM site_vectors
)"""
