"""Apply one corpus operator to a Parquet table and write the result to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.folders import Folder, escape_glob_path
from cupel.llm import decontamination, language, packing, repeats, simhash, toxicity
from cupel.llm.matrices import pack_best_fit
from cupel.llm.quality import drop_low_quality
from cupel.llm.queries import EOS_TOKEN_ID
from cupel.llm.token_counts import with_token_counts
from cupel.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from cupel.llm.vocabulary import Encoder, Vocabulary
from cupel.session import build_session


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep documents that pass the base rules and fall within their language's perplexity range."""
    return drop_low_quality(docs)


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove long substrings that occur more than once."""
    return repeats.remove_repeats(docs, args.min_bytes)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    benchmark = _read(docs.sparkSession, args.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, args.window, args.containment
    )


def judge_pages(pages: DataFrame, args: Namespace) -> DataFrame:
    """Annotate each page with its matching URL rule and allow/block verdict."""
    return apply_url_rules(pages, _read(pages.sparkSession, args.rules), args.default)


def label_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Predict each document's language with a model trained on labelled documents."""
    training_docs = _read(docs.sparkSession, args.examples or args.input)
    return language.with_language(docs, language.fit(training_docs))


def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score each document's toxicity with a model trained on labelled documents."""
    training_docs = _read(docs.sparkSession, args.examples or args.input)
    model = toxicity.fit(training_docs, _read(docs.sparkSession, args.labels))
    return toxicity.with_toxicity(docs, model)


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add byte and token counts to each document."""
    return with_token_counts(docs, Vocabulary(args.tokenizer))


def pack_sequences(docs: DataFrame, args: Namespace) -> DataFrame:
    """Concatenate all documents and chunk them into sequences of token IDs."""
    chunks = packing.concatenate_and_chunk(docs, _create_encoder(args), args.length)
    return packing.assemble_sequences(chunks, args.end_id, args.length)


def pack_matrices(docs: DataFrame, args: Namespace) -> DataFrame:
    """Bin-pack documents into rows of token IDs, splitting only those longer than a row."""
    return pack_best_fit(docs, _create_encoder(args), args.length)


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text}; by default {default}",
    }


OPTIONS = {
    "--shingle-words": _numeric_option(simhash.SHINGLE_WORDS, "the words in a shingle"),
    "--max-distance": _numeric_option(
        simhash.MAX_DISTANCE, "the bits in which near copies may differ"
    ),
    "--min-bytes": _numeric_option(
        repeats.MIN_REPEAT_BYTES, "the length from which a repeat is cut"
    ),
    "--benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "--window": _numeric_option(
        decontamination.WINDOW_WORDS, "the words that make a quotation"
    ),
    "--containment": _numeric_option(
        1.0, "the share of a window's shingles that must be there"
    ),
    "--rules": {"required": True, "help": "a Parquet table of host, path and verdict"},
    "--default": {
        "choices": [ALLOW, BLOCK],
        "default": ALLOW,
        "help": "where no rule fits",
    },
    "--examples": {
        "help": "a Parquet table of the documents to learn from; by default the input"
    },
    "--labels": {
        "required": True,
        "help": "a Parquet table of the examples' doc_id and toxic",
    },
    "--tokenizer": {"help": "a tokenizers file; by default the one in $TOKENIZER_DIR"},
    "--end-id": _numeric_option(
        EOS_TOKEN_ID, "the id that ends a document and pads a sequence"
    ),
    "--length": _numeric_option(packing.SEQUENCE_LENGTH, "the tokens in a sequence"),
}

_PACKING_OPTIONS = ("--tokenizer", "--end-id", "--length")

# Command name -> job function, followed by the options it accepts besides input and output.
COMMANDS = {
    "quality": (filter_quality,),
    "deduplicate": (deduplicate, "--shingle-words", "--max-distance"),
    "repeats": (cut_repeats, "--min-bytes"),
    "decontaminate": (decontaminate, "--benchmark", "--window", "--containment"),
    "urls": (judge_pages, "--rules", "--default"),
    "language": (label_languages, "--examples"),
    "toxicity": (score_toxicity, "--labels", "--examples"),
    "tokens": (count_tokens, "--tokenizer"),
    "pack": (pack_sequences, *_PACKING_OPTIONS),
    "matrices": (pack_matrices, *_PACKING_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output folder already exists."""
    parser = argparse.ArgumentParser(prog="cupel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, *option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the Parquet table of documents or pages")
        subparser.add_argument("output", help="the new folder for the result")
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    spark = build_session()
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    args.job(_read(spark, args.input), args).write.parquet(args.output)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(path))


def _create_encoder(args: Namespace) -> Encoder:
    return Encoder(Vocabulary(args.tokenizer), args.end_id)
