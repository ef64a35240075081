"""Toxicity scoring of deobfuscated text, using an n-gram lexicon learned from labels.

A single insult makes a long document toxic, so the score is the maximum over its n-grams, not the
mean. Each n-gram is a word prefix or a whole word. It is scored by a logistic regression on the
number of distinct words matching it and the text length, since an ambiguous word is weak evidence
when it appears once in a long text and strong evidence when it recurs in a short one.

N-grams are selected by weighted covering (Lavrač et al., "Subgroup discovery with CN2-SD", 2004): a
toxic example is down-weighted for every selected n-gram that covers it. This excludes non-toxic
words that merely co-occur with toxic ones, even when there are few labels.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    make_valid_utf8,
    sqrt,
    xxhash64,
)

from cupel.llm import deobfuscation
from cupel.llm.deobfuscation import Deobfuscator
from cupel.llm.memo import MEMO_BLOCK_BYTES
from cupel.llm.samples import balanced_sample
from cupel.llm.tasks import Columns, annotate, count_values, broadcast_value
from cupel.llm.texts import (
    PREFIX_BYTE_MASKS,
    Spans,
    Texts,
    byte_class,
    to_list_array,
    factorize,
    mix64,
)
from cupel.scratch import checkpoint_to_parquet

MAX_TRAINING_DOCUMENTS = 10_000

# N-gram lengths in bytes. The end of a word counts as one byte.
NGRAM_BYTE_LENGTHS = range(3, 13)

# Only the n-grams most associated with toxic documents are candidates for the lexicon.
MAX_CANDIDATES = 2_000

# To be selected, an n-gram needs this many toxic documents and this log-likelihood gain in nats.
MIN_SUPPORT = 2
MIN_GAIN = 8.0

# Multiplier applied to a toxic example's weight each time a selected n-gram covers it.
COVERED_WEIGHT = 0.5

# L2 penalty: the precision of the normal prior on the logistic regression coefficients.
RIDGE_PENALTY = 0.1

_WORD_BYTES = byte_class([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])

# Lead bytes and lengths of the UTF-8 sequences for punctuation, symbols and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


class NgramMatches(NamedTuple):
    """Parallel arrays with one entry per matching (text, n-gram) pair.

    `texts` and `cues` hold the text and n-gram indices, `variants` the number of distinct matching
    words, and `lengths` the text's total word count.
    """

    texts: np.ndarray
    cues: np.ndarray
    variants: np.ndarray
    lengths: np.ndarray

    @property
    def features(self) -> np.ndarray:
        """The regression features: intercept, log variant count and log word count."""
        return np.column_stack(
            [np.ones(len(self.cues)), *np.log([self.variants, self.lengths])]
        )


class ToxicityModel(NamedTuple):
    """N-gram hashes (`cues`), their coefficients (`curves`) and the score for unmatched texts."""

    restorer: Deobfuscator
    cues: np.ndarray
    curves: np.ndarray
    base_rate: float

    def judge(self, column: pa.Array) -> Columns:
        """Return each text's toxicity probability and the word that raised it most, if any."""
        texts = self.restorer.restore(column)
        words = _split_words(texts)
        matches, first_word_indices = _find_matches(texts, words, self.cues)
        match_scores = _sigmoid(
            (matches.features * self.curves[matches.cues]).sum(axis=1)
        )
        scores = np.full(len(texts), self.base_rate)
        triggers = np.full(len(texts), -1)
        np.maximum.at(scores, matches.texts, match_scores)
        top_indices = np.flatnonzero(match_scores == scores[matches.texts])
        triggers[matches.texts[top_indices]] = top_indices
        matched_words = texts.slices(words, first_word_indices).cast(pa.large_string())
        return scores, matched_words.take(pa.array(triggers, mask=triggers < 0))


def fit(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit the deobfuscator on all documents, and the lexicon on a sample of the labelled ones.

    `labels` has `doc_id` and `toxic`; rows where `toxic` isn't 0 or 1 are ignored. The sample has
    at most `max_documents` ids, about half toxic, and scores are corrected for this sampling bias.
    Texts are deduplicated. Without labels the lexicon is empty and every score is below 0.5.
    """
    deobfuscator = deobfuscation.fit(docs)
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    sample = balanced_sample(valid_labels, "toxic", max_documents)
    # The sample is bounded, so broadcast it to avoid shuffling unlabelled text.
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sample.rows), "doc_id")
    distinct_docs = sampled_docs.select("text", "toxic").distinct()
    examples = deobfuscation.with_deobfuscated_text(distinct_docs, deobfuscator).select(
        "restored", "toxic"
    )
    examples = checkpoint_to_parquet(examples, "toxicity-examples")

    candidates = _get_candidate_ngrams(examples)
    matches, is_toxic = _match_examples(examples, candidates, max_documents)
    selected = select_ngrams(matches, is_toxic)
    odds_correction = sample.shares.get(0, 1.0) / sample.shares.get(1, 1.0)
    features = matches.features
    coefficients = np.zeros((len(selected), 3))
    for row, (match_indices, weights) in zip(coefficients, selected.values()):
        row[:] = _fit_logistic_regression(
            features[match_indices], is_toxic[matches.texts[match_indices]], weights
        )
        row[0] += np.log(odds_correction)
    unmatched_labels = np.delete(
        is_toxic, matches.texts[np.isin(matches.cues, list(selected))]
    )
    base_rate = (odds_correction * unmatched_labels.sum() + 0.5) / (
        odds_correction * unmatched_labels.sum() + (~unmatched_labels).sum() + 2
    )
    return ToxicityModel(
        deobfuscator, candidates[list(selected)], coefficients, float(base_rate)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` from 0 to 1 for `text`, and the deobfuscated `trigger` word.

    Texts with no lexicon match, including null or empty ones, get the base rate and a null trigger.
    """
    broadcast_model = broadcast_value(docs, model)
    return annotate(
        docs,
        [make_valid_utf8("text")],
        lambda texts: broadcast_model.value.judge(texts),
        "score double, trigger string",
        MEMO_BLOCK_BYTES,
    )


def select_ngrams(
    matches: NgramMatches, is_toxic: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Greedily select the n-grams that best split the weighted examples into toxic and non-toxic.

    Maps each selected n-gram to the indices of its credited matches and their weights at selection
    time. Other prefixes of the same word, whose toxic examples are a subset or superset of a
    selected n-gram's, get no credit for those examples. Ties go to the lowest index.
    """
    weights, selected = np.ones(len(is_toxic)), {}
    is_toxic_match = is_toxic[matches.texts]
    total_nontoxic = (~is_toxic).sum()
    is_credited = is_toxic_match.copy()
    nontoxic = np.bincount(matches.cues, ~is_toxic_match)
    while is_credited.any():
        support = np.bincount(matches.cues, is_credited)
        toxic = np.bincount(matches.cues, is_credited * weights[matches.texts])
        total_toxic = weights[is_toxic].sum()
        gains = _log_likelihood(toxic, nontoxic) - _log_likelihood(
            total_toxic, total_nontoxic
        )
        gains += _log_likelihood(total_toxic - toxic, total_nontoxic - nontoxic)
        gains[
            (support < MIN_SUPPORT) | (toxic * total_nontoxic <= total_toxic * nontoxic)
        ] = 0
        best = int(gains.argmax())
        if gains[best] < MIN_GAIN:
            break
        match_indices = np.flatnonzero(
            (matches.cues == best) & (is_credited | ~is_toxic_match)
        )
        selected[best] = match_indices, weights[matches.texts[match_indices]]
        is_covered = np.zeros(len(is_toxic), bool)
        is_covered[matches.texts[is_credited & (matches.cues == best)]] = True
        weights[is_covered] *= COVERED_WEIGHT
        overlap = np.bincount(matches.cues, is_credited & is_covered[matches.texts])
        is_nested = overlap == np.minimum(support, support[best])
        is_credited &= ~(is_nested[matches.cues] & is_covered[matches.texts])
    return selected


def _log_likelihood(toxic: np.ndarray, nontoxic: np.ndarray) -> np.ndarray:
    eps, total = 1e-12, toxic + nontoxic
    probs = (
        np.maximum(count, eps) / np.maximum(total, eps) for count in (toxic, nontoxic)
    )
    return sum(count * np.log(prob) for count, prob in zip((toxic, nontoxic), probs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression with Newton's method.

    Features are centred so that an n-gram seen only in toxic examples gets no slopes.
    """
    means = np.append(0, features[:, 1:].mean(axis=0))
    centred = features - means
    coefficients = np.zeros(len(means))
    weighted = centred.T * weights
    step = np.ones(len(means))
    while np.abs(step).max() > 1e-8:
        probs = _sigmoid(centred @ coefficients)
        hessian = (weighted * probs * (1 - probs)) @ centred + RIDGE_PENALTY * np.eye(
            len(means)
        )
        step = np.linalg.solve(
            hessian, weighted @ (labels - probs) - RIDGE_PENALTY * coefficients
        )
        # Damp the step so that no logit changes by more than 1, which prevents overshooting.
        coefficients += step / max(np.abs(centred @ step).max(), 1)
    coefficients[0] -= means @ coefficients
    return coefficients


def _get_candidate_ngrams(examples: DataFrame) -> np.ndarray:
    """Return the n-grams most associated with toxic examples. Ties go to the longer n-gram."""

    def extract_ngrams_by_label(column, labels):
        texts = Texts.of(column)
        words = _split_words(texts)
        word_indices, ngrams = _hash_ngrams(texts, words, NGRAM_BYTE_LENGTHS)
        codes, distinct_ngrams = factorize(ngrams)
        pairs = pc.unique(words.owners[word_indices] << 32 | codes).to_numpy()
        for label in (0, 1):
            label_pairs = pairs[labels.to_numpy()[pairs >> 32] == label]
            yield label, distinct_ngrams.to_numpy()[label_pairs & 0xFFFFFFFF]

    prior = examples.agg(avg("toxic")).first()[0] or 0.0
    counts = (
        count_values(examples, extract_ngrams_by_label)
        .groupBy("value")
        .agg(
            F.sum(col("group") * col("count")).alias("toxic"),
            F.sum("count").alias("total"),
        )
    )
    association = (col("toxic") - prior * col("total")) / sqrt("total")
    candidates = counts.filter((col("toxic") >= MIN_SUPPORT) & (association > 0))
    top_candidates = candidates.orderBy(association.desc(), desc("value")).limit(
        MAX_CANDIDATES
    )
    return top_candidates.toArrow()["value"].to_numpy()


def _match_examples(
    examples: DataFrame, ngrams: np.ndarray, limit: int
) -> tuple[NgramMatches, np.ndarray]:
    """Collect the n-gram matches in the sampled examples, and whether each example is toxic."""

    def match_block(column):
        texts = Texts.of(column)
        words = _split_words(texts)
        matches, _ = _find_matches(texts, words, ngrams)
        offsets = np.searchsorted(matches.texts, np.arange(len(texts) + 1))
        return (
            to_list_array(matches.cues, offsets),
            to_list_array(matches.variants, offsets),
            words.counts,
        )

    matches_df = annotate(
        examples,
        ["restored"],
        match_block,
        "cues array<int>, variants array<int>, n long",
    )
    table = (
        matches_df.drop("restored")
        .orderBy(xxhash64("cues", "n"))
        .limit(limit)
        .toArrow()
    )
    text_indices = pc.list_parent_indices(table["cues"]).to_numpy()
    match_columns = (
        pc.list_flatten(table[name]).to_numpy() for name in ("cues", "variants")
    )
    return (
        NgramMatches(text_indices, *match_columns, table["n"].to_numpy()[text_indices]),
        table["toxic"].to_numpy() == 1,
    )


def _split_words(texts: Texts) -> Spans:
    is_word_byte = texts.matches(_WORD_BYTES).copy()
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        is_word_byte[
            np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(length)
        ] = False
    return texts.runs(is_word_byte)


def _hash_ngrams(
    texts: Texts, words: Spans, sizes: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and their prefix n-gram hashes, with the n-gram size in the top byte."""
    lengths = words.ends - words.starts
    heads = texts.packed(words.starts, np.minimum(lengths, 8))
    tails = texts.packed(
        np.minimum(words.starts + 8, words.ends - 1), np.clip(lengths - 8, 0, 8)
    )
    word_indices = [np.zeros(0, np.int64)]
    ngrams = [np.zeros(0, np.uint64)]
    for size in sizes:
        eligible = np.flatnonzero(lengths + 1 >= size)
        hashes = mix64(heads[eligible] & PREFIX_BYTE_MASKS[min(size, 8)]) >> 8
        word_indices.append(eligible)
        ngrams.append(
            hashes ^ (tails[eligible] & PREFIX_BYTE_MASKS[max(size - 8, 0)])
            | size << 56
        )
    return np.concatenate(word_indices), np.concatenate(ngrams).view(np.int64)


def _find_matches(
    texts: Texts, words: Spans, lexicon: np.ndarray
) -> tuple[NgramMatches, np.ndarray]:
    """Return the lexicon matches ordered by text, and the index of each match's first word."""
    word_indices, ngrams = _hash_ngrams(texts, words, np.unique(lexicon >> 56).tolist())
    ngram_indices = (
        pc.index_in(ngrams, pa.array(lexicon, pa.int64())).fill_null(-1).to_numpy()
    )
    word_indices = word_indices[ngram_indices >= 0]
    ngram_indices = ngram_indices[ngram_indices >= 0]
    pairs, first_indices, pair_indices = np.unique(
        words.owners[word_indices] << 32 | ngram_indices,
        return_index=True,
        return_inverse=True,
    )
    word_codes, _ = factorize(texts.slices(words, word_indices))
    variant_counts = np.bincount(np.unique(pair_indices << 32 | word_codes) >> 32)
    text_indices = pairs >> 32
    return (
        NgramMatches(
            text_indices, pairs & 0xFFFFFFFF, variant_counts, words.counts[text_indices]
        ),
        word_indices[first_indices],
    )
