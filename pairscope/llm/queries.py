"""Named queries that apply each corpus operator to a full table in a data directory.

Each takes ``(spark, data_dir)``. Long results, such as texts and token ids, are reported as SHA-256
digests, so that two runs can be compared without storing either. Where a query can be expressed in
plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from pairscope.llm.bpe.codec import round_trip
from pairscope.llm.bpe.counting import count_tokens
from pairscope.llm.bpe.vocabulary import tokenizer_path
from pairscope.llm.decontamination.passages import find_benchmark_passages
from pairscope.llm.html.extraction import extract_main_text
from pairscope.llm.language.identifier import (
    identify_languages,
    train_language_identifier,
)
from pairscope.llm.line_dedup import drop_common_lines
from pairscope.llm.near_dedup.grouping import group_near_duplicates
from pairscope.llm.near_dedup.shingles import SimilarityConfig
from pairscope.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from pairscope.llm.quality.classifier import (
    ACCEPTANCE_THRESHOLD,
    score_quality,
    train_quality_classifier,
)
from pairscope.llm.tables import read_repartitioned, read_table
from pairscope.llm.top_k import quantize, search_top_k

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the emails, IP addresses, card numbers and phone numbers in each document.

    ``spans`` lists all matches as kind:start:end, and ``base_sha256`` is the digest of that list
    restricted to these four kinds. ``max_score`` is null for a document with no matches.
    """
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("max_score"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    pages = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text.

    Lines of at least 40 characters that appear in five or more documents are kept only in the
    document with the highest id.
    """
    cleaned = drop_common_lines(
        read_repartitioned(spark, data_dir, "documents"), min_chars=40, min_docs=5
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


LINE_REMOVAL_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM (
        SELECT *, regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
               translate(bare, '{ascii_uppercase}', '{ascii_lowercase}') AS key
        FROM lines
    )
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_and_check(read_repartitioned(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def encode_and_check(docs: DataFrame) -> DataFrame:
    """Encode each document as token ids, with digests for verifying the round trip."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return round_trip(docs, tokenizer_path(ENCODING_TOKENIZER)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of three folds ``held_out`` from training."""
    docs = read_repartitioned(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = train_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 100, find the ten other vectors with the highest inner product.

    Components are rounded down to multiples of 1/1024, which makes the scores exact integers.
    """
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return search_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, row_number() OVER best_first::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    docs = read_repartitioned(spark, data_dir, "documents")
    matches = find_benchmark_passages(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of five folds ``held_out`` from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 80% similarity threshold on four-word shingles."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, percent=80)
    ).drop("n_rows")


QUERIES = (
    personal_data_spans,
    page_main_text,
    common_line_removal,
    bpe_round_trip,
    token_counts,
    language_predictions,
    nearest_embeddings,
    benchmark_contamination,
    quality_scores,
    near_duplicate_groups,
)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
