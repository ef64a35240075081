"""Loading pretrained tokenizers and encoding texts as token ids."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cupel.llm.memo import ColumnMemoizer
from cupel.llm.texts import (
    WHITESPACE_BYTES,
    Texts,
    counts_to_offsets,
    byte_class,
    to_list_array,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_PUNCTUATION = b".,!?;:"
_IS_WHITESPACE = byte_class(WHITESPACE_BYTES)
_IS_PUNCTUATION = byte_class(_PUNCTUATION)
_IS_ASCII_LETTER = byte_class(
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
)


class Vocabulary:
    """A `tokenizers` JSON definition; by default `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.

    The file is read on the driver and shipped with the job, so executors don't need a local copy.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self.definition = file.read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self.is_byte_level = _is_standard_byte_level_bpe(config)
        vocab_size = len(config["model"]["vocab"]) + len(self.special_strings)
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def chunks(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently tokenizable chunks, returned with per-text chunk offsets.

        A byte-level tokenizer never merges whitespace with a preceding visible character, or
        punctuation with a preceding letter. For any other tokenizer the texts are not split.
        """
        is_boundary = np.zeros(len(texts.raw) + 1, bool)
        if self.is_byte_level:
            is_visible = texts.data > ord(" ")
            # Every non-ASCII whitespace character starts with one of these lead bytes.
            is_visible[1:] &= texts.data[:-1] != 0xC2
            is_visible[2:] &= (texts.data[:-2] < 0xE1) | (texts.data[:-2] > 0xE3)
            is_boundary[1:-1] = is_visible[:-1] & texts.matches(_IS_WHITESPACE)[1:]
            is_boundary[1:-1] |= (
                texts.matches(_IS_ASCII_LETTER)[:-1]
                & texts.matches(_IS_PUNCTUATION)[1:]
            )
        is_boundary[texts.bounds] = True
        byte_offsets = np.flatnonzero(is_boundary)
        return texts.between(byte_offsets), np.searchsorted(byte_offsets, texts.bounds)


class Encoder:
    """Encodes texts with the `tokenizers` library, adding no special tokens but a final `end_id`."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self.vocabulary = vocabulary
        self.end_id = end_id

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets into them."""
        chunks, chunk_offsets = self.vocabulary.chunks(Texts.of(column))
        encoded = self._memo(chunks)
        offsets = encoded.offsets.to_numpy()[chunk_offsets]
        token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], self.end_id)
        return token_ids, offsets + np.arange(len(offsets))

    @cached_property
    def _memo(self) -> ColumnMemoizer:
        tokenizer = Tokenizer.from_str(self.vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_type = self.vocabulary.id_type

        def encode_chunks(chunks):
            encoding = tokenizer.encode(
                chunks, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(chunks)
            )
            return to_list_array(
                np.array(encoding.ids, id_type), counts_to_offsets(counts)
            )

        return ColumnMemoizer(encode_chunks)


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization and no splittable special tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"].encode()) & set(WHITESPACE_BYTES + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )
