"""Queries that run each corpus operator with production settings on the full tables in a folder.

Each result has one row per document, page, chunk or sequence. Text and id lists returned by an
operator are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from cupel.folders import escape_glob_path
from cupel.llm import language, toxicity
from cupel.llm.decontamination import find_contamination
from cupel.llm.matrices import write_matrices
from cupel.llm.packing import concatenate_and_chunk
from cupel.llm.quality import evaluate_quality
from cupel.llm.repeats import with_repeats_removed
from cupel.llm.simhash import find_near_duplicate_groups
from cupel.llm.token_counts import with_token_counts
from cupel.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from cupel.llm.vocabulary import Encoder, Vocabulary
from cupel.operators.frames import create_small_dataframe
from cupel.scratch import create_scratch_dir

EOS_TOKEN_ID = 0
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.5

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` Parquet table from `folder`."""
    return spark.read.parquet(escape_glob_path(f"{folder}/{name}.parquet"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter verdict."""
    quality_df = evaluate_quality(read_table(spark, folder, "documents"))
    return quality_df.select("document.doc_id", "*").drop("document")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token sequences."""
    docs = read_table(spark, folder, "documents")
    chunks_df = concatenate_and_chunk(docs, Encoder(Vocabulary(), EOS_TOKEN_ID))
    return chunks_df.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    docs, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over `TOKEN_LIMIT`."""
    counts_df = with_token_counts(read_table(spark, folder, "documents"), Vocabulary())
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether `URL_RULES` allow or block each page. A page that no rule fits is allowed."""
    rules_df = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(read_table(spark, folder, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shared scratch space as rows of 1,024 token ids and read them back."""
    path = f"{create_scratch_dir(spark, 'matrices')}/sequences"
    docs = read_table(spark, folder, "documents")
    return write_matrices(docs, path, Encoder(Vocabulary(), EOS_TOKEN_ID))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, folds=3)
    predictions_df = language.with_language(docs, language.fit(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remainder."""
    deduped_df = with_repeats_removed(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("remainder")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, folds=5)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.with_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _in_fold(fold: int, folds: int) -> Column:
    """Return the predicate `crc32(doc_id) % folds == fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
