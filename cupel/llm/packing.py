"""Pack documents by concatenating their tokens and chunking them into fixed-length sequences.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
of the partition token counts give each document its global offset, and the second pass splits
documents at sequence boundaries. No token ids are shuffled, and only the final sequence is padded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from cupel.llm.memo import MEMO_BLOCK_BYTES
from cupel.llm.tasks import Columns, map_blocks, broadcast_value
from cupel.llm.texts import Texts, to_binary_array, counts_to_offsets, concat_ranges
from cupel.llm.vocabulary import Encoder
from cupel.scratch import checkpoint_to_parquet

SEQUENCE_LENGTH = 1024

# Element type of the binary `ids` column in segments and sequences.
TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "ids binary, doc_id {}, doc_tokens long, part int, place long"
_SEGMENT_SCHEMA = "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def concatenate_and_chunk(
    docs: DataFrame, encoder: Encoder, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Chunk documents into sequences of `length` tokens and return one row per document segment.

    A segment's `ids` hold `length` of the document's `doc_tokens` tokens, beginning at `start`, and
    are placed at `offset` in sequence `sequence_id`. Documents are concatenated in input partition
    order. All rows are packed, including duplicates; a null or empty text is encoded as a single
    EOS id. The first pass is checkpointed so that task retries cannot change document offsets.
    """
    if length < 1:
        raise ValueError("a sequence must have room for a token")
    doc_id_type = docs.select("doc_id").dtypes[0][1]
    encoded = map_blocks(
        docs.select("text", "doc_id", spark_partition_id()),
        partial(_encode_partition, broadcast_value(docs, encoder)),
        _ENCODED_SCHEMA.format(doc_id_type),
        MEMO_BLOCK_BYTES,
    )
    encoded = checkpoint_to_parquet(encoded, "token-ids")

    # Only one token count per partition is collected to the driver.
    token_counts = dict(encoded.groupBy("part").sum("doc_tokens").collect())
    partition_sizes = [
        token_counts.get(partition_id, 0)
        for partition_id in range(max(token_counts, default=0) + 1)
    ]
    chunk_fn = partial(
        _chunk_partition,
        counts_to_offsets(np.array(partition_sizes)),
        encoder.vocabulary.id_type,
        length,
    )
    return map_blocks(encoded, chunk_fn, _SEGMENT_SCHEMA.format(doc_id_type))


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, `n_tokens` and segment `boundaries`."""
    fields = ("offset", "length", "doc_id", "start", "doc_tokens")
    aggregated = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*fields, "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return aggregated.select(
        "sequence_id",
        rpad(concatenated_ids, length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    encoder_bc: Broadcast, blocks: Iterator[Columns]
) -> Iterator[Columns]:
    block_offset = 0
    for texts, doc_ids, partition_ids in blocks:
        token_ids, offsets = encoder_bc.value.encode(texts)
        yield to_binary_array(token_ids, offsets), doc_ids, np.diff(
            offsets
        ), partition_ids, block_offset + offsets[:-1]
        block_offset += len(token_ids)


def _chunk_partition(
    partition_offsets: np.ndarray,
    stored_dtype: np.dtype,
    length: int,
    blocks: Iterator[list[pa.Array]],
) -> Iterator[Columns]:
    for binary_ids, doc_ids, doc_tokens, partition_ids, local_offsets in blocks:
        doc_starts = (
            partition_offsets[partition_ids.to_numpy()] + local_offsets.to_numpy()
        )
        doc_ends = doc_starts + doc_tokens.to_numpy()
        segment_counts = (doc_ends - 1) // length - doc_starts // length + 1
        doc_indices = np.repeat(np.arange(len(doc_starts)), segment_counts)
        sequence_ids = concat_ranges(doc_starts // length, segment_counts)
        segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        sizes = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length)
            - segment_starts
        )
        token_ids = Texts.of(binary_ids).data.view(stored_dtype).astype(TOKEN_ID_DTYPE)
        yield (
            *(
                doc_ids.take(doc_indices),
                segment_starts - doc_starts[doc_indices],
                sizes,
                doc_tokens.take(doc_indices),
            ),
            *(
                sequence_ids,
                segment_starts % length,
                to_binary_array(token_ids, counts_to_offsets(sizes)),
            ),
        )
