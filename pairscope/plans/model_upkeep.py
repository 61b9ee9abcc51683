"""Prepare, inspect and extend an embedding model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairscope.functions.vectors import is_valid_vector
from pairscope.operators.embeddings.dictionaries import (
    count_names,
    decode_pairs,
    encode_pairs,
    extend_model,
    number_names,
)
from pairscope.operators.embeddings.full_softmax import fold_in
from pairscope.operators.embeddings.monitoring import (
    label_bands,
    norm_histogram,
    vector_norms,
)
from pairscope.operators.embeddings.parameters import (
    PARAMETERS,
    initialize_parameters,
    get_label_space_size,
    save_model,
    filter_valid_parameters,
)
from pairscope.operators.embeddings.softmax import fetch_vectors
from pairscope.operators.skew import look_up
from pairscope.plans.inputs import (
    SEED,
    STORED_MODEL_SQL,
    complete_sql,
    read_stored_model,
)
from pairscope.runtime.sizing import repartition_small_input
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.pair_files import write_pair_files
from pairscope.sources.tables import STORED_DIM, read_table, write_table

log = logging.getLogger(__name__)


def build_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs to IPs and sites by descending frequency and return the saved table."""
    impressions = read_table(spark, data_dir, "impressions").dropna(
        subset=["ip", "site"]
    )
    return write_table(
        number_names(count_names(impressions)),
        new_temp_path(spark, "dictionaries"),
        "side",
    )


ID_DICTIONARIES_SQL = """
WITH views AS (SELECT ip, site FROM impressions WHERE ip IS NOT NULL AND site IS NOT NULL)
SELECT side, name, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, name) - 1 AS id,
       count(*) AS n_rows
FROM (SELECT 'input' AS side, ip AS name FROM views UNION ALL SELECT 'label', site FROM views)
GROUP BY side, name
"""


def encode_impression_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode impressions with the stored model's IDs and also write them as training pair files."""
    impressions = read_table(spark, data_dir, "impressions").select(
        "imp_id", "ip", "site"
    )
    pairs = encode_pairs(impressions, read_stored_model(spark, data_dir))
    pairs = pairs.select("imp_id", "input_id", "label_id")
    n_written = write_pair_files(pairs, new_temp_path(spark, "pairs"))
    log.info(
        "left out %d views with an unknown address or site",
        impressions.count() - n_written,
    )
    return pairs


ENCODED_VIEWS_SQL = """
SELECT imp_id, input_id, label_id
FROM impressions JOIN ip_vectors USING (ip) JOIN site_vectors USING (site)
"""


def decode_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training pair's IDs back to its IP and site for traceability."""
    pairs = read_table(spark, data_dir, "id_pairs").select(
        "pair_id", "input_id", "label_id"
    )
    return decode_pairs(pairs, read_stored_model(spark, data_dir)).select(
        *pairs.columns, "ip", "site"
    )


DECODED_PAIRS_SQL = """
SELECT pair_id, input_id, label_id, ip, site
FROM id_pairs LEFT JOIN ip_vectors USING (input_id) LEFT JOIN site_vectors USING (label_id)
"""


def init_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a 400-dimensional embedding for every ID in the stored model."""
    return initialize_parameters(
        repartition_small_input(
            read_stored_model(spark, data_dir).select("side", "id")
        ),
        seed=SEED,
    )


def extend_embedding_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add initial embeddings for out-of-vocabulary IPs and sites and return the saved model."""
    impressions = read_table(spark, data_dir, "impressions")
    extended_model = extend_model(
        read_stored_model(spark, data_dir), impressions, STORED_DIM, SEED
    )
    return save_model(extended_model, new_temp_path(spark, "extended-model")).table(
        PARAMETERS
    )


def embed_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save embeddings from the impressions of IPs that have no valid stored vector."""
    known_ips = read_table(spark, data_dir, "ip_vectors").filter(
        is_valid_vector("vector", STORED_DIM)
    )
    encoded_pairs = look_up(
        read_table(spark, data_dir, "impressions").select("ip", "site").dropna(),
        "left",
        ip=known_ips.select("ip", "input_id"),
        site=read_table(spark, data_dir, "site_vectors").select("site", "label_id"),
    )
    new_ip_pairs = encoded_pairs.filter(col("input_id").isNull())
    frozen_params = filter_valid_parameters(
        read_stored_model(spark, data_dir), STORED_DIM
    )
    embeddings = fold_in(new_ip_pairs, frozen_params, STORED_DIM, "ip", SEED)
    return write_table(
        embeddings.withColumnRenamed("n_pairs", "n_rows"),
        new_temp_path(spark, "new-ips"),
    )


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each training pair to its stored input vector."""
    pairs = read_table(spark, data_dir, "id_pairs").select("pair_id", "input_id")
    return fetch_vectors(pairs, read_table(spark, data_dir, "ip_vectors"), "input_id")


PAIRS_WITH_VECTORS_SQL = """
SELECT pair_id, p.input_id, v.input_id IS NOT NULL AS found, vector
FROM id_pairs p LEFT JOIN ip_vectors v ON p.input_id = v.input_id
"""


def embedding_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of every stored vector."""
    return vector_norms(read_stored_model(spark, data_dir), STORED_DIM)


VECTOR_NORMS_SQL = f"""
SELECT side, id,
       if({complete_sql()}, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x))), NULL)
           AS norm
FROM {STORED_MODEL_SQL}
"""


def embedding_norm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and histogram of L2 norms for each side of the model."""
    return norm_histogram(read_stored_model(spark, data_dir), STORED_DIM)


NORM_HISTOGRAM_SQL = f"""
SELECT side, bucket, count(*) AS n_vectors, min_norm, max_norm, mean_norm
FROM (
    SELECT side, min(norm) OVER s AS min_norm, max(norm) OVER s AS max_norm,
           avg(norm) OVER s AS mean_norm, max_norm - min_norm AS width,
           if(width = 0, 0, least(19, floor(20 * (norm - min_norm) / width)))::INT AS bucket
    FROM ({VECTOR_NORMS_SQL})
    WHERE norm IS NOT NULL
    WINDOW s AS (PARTITION BY side)
)
GROUP BY ALL
"""


def sampler_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed label frequencies with the sampler's distribution in log2 buckets."""
    n_labels = get_label_space_size(read_table(spark, data_dir, "site_vectors"))
    return label_bands(read_table(spark, data_dir, "id_pairs"), n_labels)


LABEL_BANDS_SQL = """
SELECT band::INT AS band, count(label_id) AS n_pairs, count(DISTINCT label_id) AS n_labels,
       n_pairs / nullif(sum(n_pairs) OVER (), 0) AS observed_share,
       ln(least(2 ** (band + 1), n + 1) / 2 ** band) / ln(n + 1) AS expected_share
FROM (SELECT max(label_id) + 1 AS n FROM site_vectors)
JOIN range(63) bands(band) ON 2 ** band <= n
LEFT JOIN id_pairs ON label_id < n AND label_id + 1 >= 2 ** band AND label_id + 1 < 2 ** (band + 1)
GROUP BY band, n
"""
