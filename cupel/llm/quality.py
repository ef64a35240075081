"""Quality filtering based on text statistics and per-language perplexity bands.

High perplexity under a language's model indicates noise or mislabelled text. Low perplexity
indicates boilerplate such as lists, decorative formatting and templates.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
    struct,
    xxhash64,
)

from cupel.llm import kneser_ney
from cupel.llm.kneser_ney import KneserNeyModel
from cupel.llm.tasks import Annotation, Columns, annotate_together
from cupel.llm.texts import (
    WHITESPACE_BYTES,
    NON_WHITESPACE_BYTE_CLASS,
    Spans,
    Texts,
    to_binary_array,
    byte_class,
    factorize,
    segment_sum,
)
from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A model trained on these symbols would give symbol-heavy lists and menus low perplexity. Excluding
# them from the vocabulary keeps them improbable, however often they occur in the corpus.
SYMBOLS = "#*$%&|<>"

# Band half-width, in standard deviations around the median log perplexity. The standard deviation
# is estimated from the interquartile range, which is robust to the outliers being filtered.
BAND_DEVIATIONS = 4.0
IQR_PER_STDDEV = 1.349

# A band spans at least these multiples of the median, even if a language has very low variance.
MIN_BAND_FACTORS = (0.8, 2.0)

# Log perplexities range from 0 to a few dozen and are rounded into bins of this width.
HISTOGRAM_BIN_WIDTH = 1 / 1024

_CONTINUATION_BYTES = range(0x80, 0xC0)
_WORD_CHAR_BYTE_CLASS = byte_class(
    [*WHITESPACE_BYTES, *_CONTINUATION_BYTES], inverted=True
)
_SYMBOL_BYTE_CLASS = byte_class(SYMBOLS.encode())
_NON_NEWLINE_BYTE_CLASS = byte_class(b"\n", inverted=True)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and a `base_failed` flag for short or repetitive texts.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    the characters `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by an 8-gram that is repeated within the text. A null
    or empty text has all-zero statistics and fails.
    """
    return _with_base_rules(annotate_together(docs, _STATISTICS_ANNOTATION))


def train_corpus_model(docs: DataFrame) -> KneserNeyModel:
    """Train a model per language on all documents, excluding `SYMBOLS` from the vocabulary."""
    return kneser_ney.fit(docs, unknown=SYMBOLS.encode())


def compute_perplexity_bands(
    scores: DataFrame, num_stddevs: float = BAND_DEVIATIONS
) -> DataFrame:
    """Compute `min_perplexity` and `max_perplexity` per `lang` from every row's `perplexity`."""
    binned_log_perplexity = (
        F.round(log("perplexity") / HISTOGRAM_BIN_WIDTH) * HISTOGRAM_BIN_WIDTH
    )
    quartiles = scores.groupBy("lang").agg(
        percentile(binned_log_perplexity, [0.25, 0.5, 0.75]).alias("at")
    )
    q1, median, q3 = (col("at")[index] for index in range(3))
    band_factor = exp(num_stddevs * (q3 - q1) / IQR_PER_STDDEV)
    lower_factor, upper_factor = map(lit, MIN_BAND_FACTORS)
    return quartiles.select(
        "lang",
        (exp(median) * least(1 / band_factor, lower_factor)).alias("min_perplexity"),
        (exp(median) * greatest(band_factor, upper_factor)).alias("max_perplexity"),
    )


def evaluate_quality(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    model: KneserNeyModel | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Flag each row as `kept` if it passes the base rules and is within its language's band.

    Returns `passthrough_cols` in a `document` struct, the statistics, `base_failed`, `kept`,
    `perplexity` and the band limits. `model` defaults to `train_corpus_model(docs)`. Default bands
    are computed from the texts that pass the base rules, deduplicated so that copies cannot skew
    them. A null `lang` is treated as a separate language. Without a band, only base rules apply.
    """
    model = model or train_corpus_model(docs)
    input_df = docs.select(struct(*passthrough_cols).alias("document"), "text", "lang")
    scored = _with_base_rules(
        kneser_ney.with_perplexity(input_df, model, _STATISTICS_ANNOTATION)
    )
    scored = checkpoint_to_parquet(
        scored.withColumn("text", xxhash64("text")), "quality-scores"
    )
    if bands is None:
        by_text = scored.filter(~col("base_failed")).groupBy("lang", "text")
        deduplicated = by_text.agg(F.min("perplexity").alias("perplexity"))
        bands = checkpoint_to_parquet(
            compute_perplexity_bands(deduplicated), "perplexity-bands"
        )

    def hash_lang(df):
        return df.withColumn("lang", xxhash64("lang"))

    in_band = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    passes_filters = ~col("base_failed") & coalesce(in_band, lit(True))
    return skew_aware_lookup(hash_lang(scored), "lang", hash_lang(bands)).select(
        *("document", *STATISTICS, "base_failed", passes_filters.alias("kept")),
        *("perplexity", "min_perplexity", "max_perplexity"),
    )


def drop_low_quality(docs: DataFrame, model: KneserNeyModel | None = None) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns. No text is shuffled."""
    return evaluate_quality(docs, ["*"], model).filter("kept").select("document.*")


def _with_base_rules(stats_df: DataFrame) -> DataFrame:
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )
    return stats_df.withColumn("base_failed", failed)


def _compute_statistics(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = texts.runs(texts.matches(NON_WHITESPACE_BYTE_CLASS))
    return (
        words.counts,
        texts.count(_WORD_CHAR_BYTE_CLASS),
        texts.count(_SYMBOL_BYTE_CLASS),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    )


_STATISTICS_ANNOTATION = Annotation(
    ["text"], _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
)


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.matches(_NON_NEWLINE_BYTE_CLASS))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    line_codes, _ = factorize(texts.slices(lines))
    line_keys = np.sort((lines.owners << 32 | line_codes)[has_word])
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    if len(words.starts) < REPEAT_WINDOW:
        return np.zeros(len(texts), np.int64)
    word_codes, _ = factorize(texts.slices(words))
    doc_indices = sliding_window_view(
        words.owners.astype(word_codes.dtype), REPEAT_WINDOW
    )
    windows = np.column_stack(
        [doc_indices[:, 0], sliding_window_view(word_codes, REPEAT_WINDOW)]
    )
    window_codes, _ = factorize(
        to_binary_array(windows, np.arange(len(windows) + 1) * windows.shape[1])
    )
    starts = np.flatnonzero(doc_indices[:, 0] == doc_indices[:, -1])
    starts = starts[np.bincount(window_codes[starts])[window_codes[starts]] > 1]
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return segment_sum(is_repeated, words.bounds)
