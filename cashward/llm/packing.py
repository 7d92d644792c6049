"""Pack documents, in order, into training sequences using dynamic programming.

Each text is tokenized once. Cuts are then planned from sentence lengths alone: the ordered corpus
is split into segments of a few hundred sequences (the ``stretch`` column), and each segment is
solved exactly in one task. Only the final plan is joined to the token ids.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray, is_space, lengths_to_offsets, concat_ranges
from cashward.llm.bpe import BpeTokenizer
from cashward.llm.frames import DOCUMENT_KEY_TYPE, document_key, store, with_offsets
from cashward.llm.tasks import map_batches, map_column, map_groups

_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)

# Token interval between candidate cuts inside a sentence that is longer than a sequence.
_FORCED_CUT_STEP = 8


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    Cuts between documents have no penalty. ``sequences_per_stretch`` sets the size of the segment
    planned by one task. Each segment ends at a document boundary, which wastes half a sequence on
    average.
    """

    sequence_length: int = 4096
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 256
    sequences_per_stretch: int = 256


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    end_id: int,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces assigned to sequences.

    Each output row is a piece with ``doc_id``, its ``start`` in the document, ``length``, ``ids``,
    the document's ``doc_tokens``, ``sequence_id`` and its ``offset`` in the sequence. The last two
    are contiguous from 0, and sorting by them yields the documents in ascending id order,
    regardless of input partitioning.

    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as
    needed. Null ids sort last. Every row is packed, including duplicates, and rows with the same id
    are ordered by a hash of the text. Other columns are ignored. Empty input returns no rows.
    """
    id_type = np.dtype(
        "<u2" if max(len(tokenizer.vocabulary) - 1, end_id) < 1 << 16 else "<u4"
    )
    encoded_df = store(
        map_batches(
            docs.select(document_key().alias("key"), "text"),
            partial(_encode, tokenizer=tokenizer, end_id=end_id, id_type=id_type),
            f"key {DOCUMENT_KEY_TYPE}, doc_tokens long, sentences array<int>, ids binary",
        ).withColumn("row", F.monotonically_increasing_id())
    )

    def unpack_ids(packed: pa.Array) -> pa.Array:
        data = RaggedArray.of_bytes(packed)
        ids = data.values.view(id_type).astype(np.int32)
        return RaggedArray(ids, data.offsets // id_type.itemsize).to_lists()

    id_size = id_type.itemsize
    piece_bytes = F.expr(
        f"substring(ids, int(start * {id_size} + 1), int(length * {id_size}))"
    )
    return encoded_df.join(_plan_pieces(encoded_df.drop("ids"), rules), "row").select(
        "key.doc_id",
        "start",
        "length",
        map_column(piece_bytes, unpack_ids, "array<int>").alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    padding = F.array_repeat(
        F.lit(pad_id), (sequence_length - F.col("filled")).cast("int")
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def find_min_cost_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the cut positions that minimize padding plus penalties, including both endpoints.

    Total padding is ``max_length`` per sequence minus the constant token count, so the cost of a
    cut is ``max_length``, plus its penalty, plus the minimum cost of a cut at most ``max_length``
    tokens earlier. A monotonic queue tracks that sliding-window minimum. Ties favour the fuller
    last sequence.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - max_length
        while positions[queue[0]] < window_start:
            queue.popleft()
        predecessors[cut] = best = queue[0]
        costs[cut] = cost = costs[best] + max_length + penalties[cut]
        while costs[queue[-1]] > cost:
            queue.pop()
        queue.append(cut)

    selected_cuts = [len(positions) - 1]
    while selected_cuts[-1]:
        selected_cuts.append(predecessors[selected_cuts[-1]])
    return [positions[cut] for cut in reversed(selected_cuts)]


def _encode(
    batch: pa.RecordBatch, tokenizer: BpeTokenizer, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode each document to binary-packed token ids and per-sentence token counts."""
    texts = RaggedArray.of_bytes(batch["text"])
    sentence_bounds = np.union1d(_find_sentence_ends(texts.values), texts.offsets)
    sentences = tokenizer.encode_batch(RaggedArray(texts.values, sentence_bounds))
    doc_offsets = np.searchsorted(sentence_bounds, texts.offsets)
    ids = sentences.joined(doc_offsets).ended_by(end_id)
    yield pa.record_batch(
        {
            "key": batch["key"],
            "doc_tokens": ids.lengths,
            "sentences": RaggedArray(
                sentences.lengths.astype(np.int32), doc_offsets
            ).to_lists(),
            "ids": RaggedArray(ids.values.astype(id_type), ids.offsets).to_binary(),
        }
    )


def _find_sentence_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of whitespace after a sentence terminator or newlines after visible ASCII.

    No token spans these boundaries, so sentences can be encoded independently.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    ends_line = (
        (next_bytes == ord("\n")) & (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    )
    ends_sentence = np.isin(prev_bytes, _SENTENCE_TERMINATORS, kind="sort") & is_space(
        next_bytes
    )
    return np.flatnonzero(ends_line | ends_sentence) + 1


def _plan_pieces(sizes_df: DataFrame, rules: PackingConfig) -> DataFrame:
    """Plan the pieces of every ``row`` and number the sequences globally across segments."""
    segment_tokens = rules.sequence_length * rules.sequences_per_stretch
    segmented_df = with_offsets(
        sizes_df, F.col("doc_tokens"), ["key", "row"]
    ).selectExpr(
        f"offset DIV {segment_tokens} AS stretch",
        "offset",
        "row",
        "doc_tokens",
        "sentences",
    )
    pieces_df = store(
        map_groups(
            segmented_df,
            ["stretch"],
            partial(_plan_segment, rules=rules),
            "stretch long, row long, start long, length long, sequence long, offset long",
        )
    )
    counts_df = pieces_df.groupBy("stretch").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    offsets_df = with_offsets(counts_df, F.col("sequences"), ["stretch"])
    return pieces_df.join(
        offsets_df.selectExpr("stretch", "offset AS first"), "stretch"
    ).selectExpr("row", "start", "length", "first + sequence AS sequence_id", "offset")


def _plan_segment(docs: pa.Table, rules: PackingConfig) -> pa.Table:
    docs = docs.sort_by("offset")
    doc_bounds = lengths_to_offsets(docs["doc_tokens"].to_numpy())
    sentence_lengths = RaggedArray.of_lists(docs["sentences"].combine_chunks())
    positions, penalties = _find_candidate_cuts(doc_bounds, sentence_lengths, rules)
    cuts = np.array(
        find_min_cost_cuts(
            positions.tolist(), penalties.tolist(), rules.sequence_length
        )
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    return pa.table(
        {
            "stretch": docs["stretch"].take(doc_idx),
            "row": docs["row"].take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "sequence": sequence_idx,
            "offset": starts - cuts[sequence_idx],
        }
    )


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_lengths: RaggedArray, rules: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a segment may be cut, and the penalty for each."""
    # Shift by the document index to account for the end token of each preceding document.
    sentence_starts = (
        lengths_to_offsets(sentence_lengths.values)[:-1] + sentence_lengths.owners()
    )
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_starts[sentence_lengths.values > 0]] = rules.sentence_cut_penalty
    penalties[doc_bounds] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    gaps = np.diff(boundaries)
    is_too_long = gaps > rules.sequence_length
    interior_positions = concat_ranges(
        boundaries[:-1][is_too_long] + 1, gaps[is_too_long] - 1
    )
    step = min(_FORCED_CUT_STEP, rules.sequence_length)
    penalties[interior_positions[interior_positions % step == 0]] = (
        rules.forced_cut_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
