"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns a DataFrame of documents.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cupel.llm.decontamination import drop_contaminated
from cupel.llm.packing import concatenate_and_chunk
from cupel.llm.quality import drop_low_quality
from cupel.llm.queries import EOS_TOKEN_ID, read_table
from cupel.llm.repeats import remove_repeats
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.stages import run_checkpointed_stages
from cupel.llm.vocabulary import Encoder, Vocabulary
from cupel.scratch import checkpoint_to_parquet
from cupel.session import build_session

# Minimum length of a repeated passage to remove; roughly 50 words.
MIN_PASSAGE_BYTES = 256


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's perplexity range."""
    return drop_low_quality(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove long repeated passages and drop any documents left empty."""
    deduped_df = remove_repeats(docs, MIN_PASSAGE_BYTES)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that contain text from the `benchmark` table in `input_dir`."""
    return drop_contaminated(docs, read_table(spark, input_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per chunk with its token IDs."""
    chunks_df = concatenate_and_chunk(docs, Encoder(Vocabulary(), EOS_TOKEN_ID))
    return chunks_df.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to Parquet."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, input_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and save their outputs. Reruns skip completed stages."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    parser.add_argument(
        "--revision", default="", help="a new value makes all stages run again"
    )
    options = parser.parse_args(argv)
    stage_results = run_checkpointed_stages(
        build_session(),
        PIPELINE_STAGES,
        options.corpus,
        options.output,
        ["benchmark"],
        options.revision,
    )
    for name, location, row_count, reused in stage_results:
        print(
            f"{name:<26}{row_count:>16,} rows  {'reused' if reused else 'computed':<10}{location}"
        )


if __name__ == "__main__":
    main()
