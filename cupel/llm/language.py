"""Language identification by mean-pooling the per-byte predictions of a recurrent network."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring

from cupel.llm import gru
from cupel.llm.samples import balanced_sample
from cupel.llm.tasks import Columns, annotate, broadcast_value
from cupel.llm.texts import Texts, segment_sum

UNDETERMINED = "und"

# Maximum training sample size. Each document contributes one excerpt.
MAX_TRAINING_DOCUMENTS = 8_000
EXCERPT_CHARACTERS = 500

# Sufficient for a few languages. Increase both to support dozens.
HIDDEN_UNITS = 12
TRAINING_STEPS = 250

_BLOCK_BYTES = 1 << 22


class LanguageModel(NamedTuple):
    """A classifier and its languages in class order. `network` is None if `languages` is empty."""

    languages: list[str]
    network: gru.Network | None

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return the mean per-byte probability for each text and language."""
        prob_sums = np.zeros((len(texts), len(self.languages)))
        stream = _to_symbol_stream(texts)
        offsets = texts.bounds + np.arange(len(texts) + 1)
        num_processed = 0
        for probabilities in self.network.label(stream) if self.network else ():
            batch_size = probabilities.shape[1]
            probabilities[
                :, stream[num_processed : num_processed + batch_size] == gru.SEPARATOR
            ] = 0
            batch_offsets = np.clip(offsets - num_processed, 0, batch_size)
            prob_sums += np.column_stack(
                [segment_sum(row, batch_offsets) for row in probabilities]
            )
            num_processed += batch_size
        return prob_sums / np.maximum(np.diff(texts.bounds), 1)[:, None]


def fit(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    hidden_units: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train on a sample of the rows with a non-null `lang` and at least one letter in `text`.

    The sample has at most `max_documents` rows and is roughly balanced across languages.
    """
    max_offset = greatest(length("text") - EXCERPT_CHARACTERS, lit(0))
    excerpt = substring(
        "text", pmod(F.hash("text"), max_offset + 1) + 1, EXCERPT_CHARACTERS
    )
    excerpts = docs.filter(col("text").rlike(r"\p{L}")).select(
        excerpt.alias("text"), "lang"
    )
    sample = balanced_sample(excerpts, "lang", max_documents).rows.toArrow()
    if not len(sample):
        return LanguageModel([], None)
    languages = sorted(sample["lang"].unique().to_pylist())
    texts = Texts.of(sample["text"].combine_chunks())
    class_ids = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    labels = np.repeat(class_ids, np.diff(texts.bounds) + 1)
    network = gru.train(
        _to_symbol_stream(texts), labels, len(languages), hidden_units, steps
    )
    return LanguageModel(languages, network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the top language (`lang_pred`), its `score` and all pooled probabilities (`lang_shares`).

    Uses only `text`, without truncation. For multilingual text, `lang_shares` approximates the
    proportion of each language. Ties are broken alphabetically. Texts that are null or contain no
    letters are labelled `und` with score 0, as are all texts if the model has no languages.
    """
    model_bc = broadcast_value(docs, model)
    return annotate(
        docs,
        ["text"],
        lambda texts: _predict(model_bc.value, texts),
        "lang_pred string, score double, lang_shares map<string, double>",
        _BLOCK_BYTES,
    )


def _to_symbol_stream(texts: Texts) -> np.ndarray:
    return np.insert(texts.data.astype(np.uint16), texts.bounds[1:], gru.SEPARATOR)


def _predict(model: LanguageModel, column: pa.Array) -> Columns:
    lang_probs = model.pooled(Texts.of(column)).clip(0, 1)
    has_letter = pc.match_substring_regex(column, r"\pL").fill_null(False)
    lang_probs *= has_letter.to_numpy(zero_copy_only=False)[:, None]
    scores = np.column_stack([np.zeros(len(lang_probs)), lang_probs])
    labels = pa.array([UNDETERMINED, *model.languages])
    lang_shares = pa.MapArray.from_arrays(
        pa.array(np.arange(len(lang_probs) + 1) * lang_probs.shape[1], pa.int32()),
        pa.array(model.languages * len(lang_probs), pa.string()),
        lang_probs.ravel(),
    )
    return labels.take(scores.argmax(axis=1)), scores.max(axis=1), lang_shares
