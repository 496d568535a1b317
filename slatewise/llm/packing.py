"""Pack documents into fixed-length sequences that mix sources in target proportions.

Each source is a token queue scheduled with deficit round-robin (Shreedhar and Varghese, 1995): in each window, a
source adds its quantum to its deficit counter, emits that many whole tokens, and carries the remainder forward.

Windows are grouped into blocks that are scheduled in parallel. After ``w`` windows, a non-empty queue has emitted
``floor(w * quantum)`` tokens. Each block's initial deficits and queue offsets can therefore be computed exactly, and
the result is identical to that of a single sequential pass.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
)
from slatewise.llm.documents import map_slices, text_digest, select_texts
from slatewise.llm.tokenizing import SharedEncoder
from slatewise.operators.frames import create_literal_df
from slatewise.operators.keyed import lookup
from slatewise.operators.ordered import add_cumulative_sums, add_row_index
from slatewise.workspace import materialize, materialize_measured, use_every_core

# Quanta and deficits are fixed-point integers (this many units per token) to avoid accumulating rounding error.
_FIXED_POINT_SCALE = 1 << 24

# Each queue is sorted in at least _MIN_BUCKETS hash buckets, with more added to stay within about _ROWS_PER_BUCKET.
_MIN_BUCKETS = 256
_ROWS_PER_BUCKET = 100_000


def _encode_documents(
    docs: DataFrame, encoder: SharedEncoder, end_id: int
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder.local().encode(batch["text"], end_id)
        return {"doc_tokens": np.diff(offsets), "ids": to_binary_array(ids, offsets)}

    texts = use_every_core(
        select_texts(docs, F.col("source").cast("string"), text_digest())
    )
    encoded = map_slices(
        texts,
        encode_batch,
        "doc_id long, source string, digest long, doc_tokens long, ids binary",
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _compute_quanta(
    doc_sizes: DataFrame,
    n_tokens: int,
    shares: Mapping[str | None, float],
    window_tokens: int,
) -> DataFrame:
    """Return each ``source`` with its ``quantum``, the fixed-point number of tokens it is allocated per window."""
    share_rows = [(source, float(share)) for source, share in shares.items()]
    shares_df = F.broadcast(
        create_literal_df(
            doc_sizes.sparkSession, share_rows, "source string, share double"
        )
    )
    sources = lookup(
        doc_sizes.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")),
        shares_df,
        ["source"],
    )
    source_shares = sources.withColumn(
        "share", F.coalesce("share", F.col("tokens") / n_tokens)
    )
    source_shares, metrics = materialize_measured(source_shares, total=F.sum("share"))
    quantum = F.ceil(
        F.col("share")
        / (metrics["total"] or 1.0)
        * (window_tokens * _FIXED_POINT_SCALE)
    )
    return source_shares.select("source", quantum.alias("quantum"))


def _build_source_queues(
    doc_sizes: DataFrame, n_rows: int, quanta: DataFrame, seed: int
) -> DataFrame:
    """Order each source's documents by a seeded hash and add ``ahead``, each document's token offset in its queue."""
    bucket_bits = max(_MIN_BUCKETS - 1, n_rows // _ROWS_PER_BUCKET).bit_length()
    indexed = add_row_index(
        doc_sizes, ["doc_id"], ["digest", "source", "row"], "occurrence"
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "occurrence")
    bucketed, _ = materialize(
        indexed.withColumns(
            {"ticket": sort_key, "bucket": F.shiftright(sort_key, 64 - bucket_bits)}
        )
    )

    source_window = (
        Window.partitionBy("source")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    buckets = bucketed.groupBy("source", "bucket").agg(
        F.sum("doc_tokens").alias("ahead")
    )
    buckets = buckets.withColumn(
        "ahead", F.sum("ahead").over(source_window) - F.col("ahead")
    )
    bucket_window = Window.partitionBy("source", "bucket").orderBy(
        "ticket", "doc_id", "occurrence"
    )
    local_offset = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("doc_tokens")
    with_offsets = lookup(
        bucketed.withColumn("within", local_offset),
        lookup(buckets, quanta, ["source"]),
        ["source", "bucket"],
    )
    return with_offsets.selectExpr(
        "row",
        "occurrence",
        "source",
        "doc_tokens",
        "quantum",
        "ahead + within as ahead",
    )


def _split_at_block_boundaries(queued_docs: DataFrame, block_windows: int) -> DataFrame:
    """Split documents into one part per block, each with its source's ``deficit`` at the start of that block."""
    block_quantum = f"(cast(quantum as decimal(19, 0)) * {block_windows})"

    def block_index_expr(token_count: str) -> str:
        return f"(cast({token_count} as decimal(19, 0)) * {_FIXED_POINT_SCALE} - 1) div {block_quantum}"

    block_range = f"sequence({block_index_expr('ahead + 1')}, {block_index_expr('ahead + doc_tokens')})"
    parts = queued_docs.selectExpr("*", f"explode({block_range}) as block").selectExpr(
        "block",
        "row",
        "occurrence",
        "source",
        "quantum",
        f"cast(block * {block_quantum} % {_FIXED_POINT_SCALE} as long) as deficit",
        f"greatest(ahead, block * {block_quantum} div {_FIXED_POINT_SCALE}) as begin",
        f"least(ahead + doc_tokens, (block + 1) * {block_quantum} div {_FIXED_POINT_SCALE}) - begin as tokens",
    )
    parts, _ = materialize(parts.filter("tokens > 0"))
    totals = add_cumulative_sums(
        parts.groupBy("block").agg(F.sum("tokens").alias("tokens")),
        [],
        ["block"],
        ["tokens"],
    )
    return parts.join(
        totals.selectExpr("block", "tokens_so_far - tokens as block_start"), "block"
    )


def _deficit_round_robin(
    remaining: np.ndarray, quantum: np.ndarray, deficit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drain the queues and return the start (in the concatenated queues) and length of each scheduled token run."""
    ends = np.cumsum(remaining)
    starts = []
    lengths = []
    while remaining.any():
        deficit = deficit + quantum
        emitted = np.minimum(deficit // _FIXED_POINT_SCALE, remaining)
        starts.append((ends - remaining)[emitted > 0])
        lengths.append(emitted[emitted > 0])
        deficit = deficit - emitted * _FIXED_POINT_SCALE
        remaining = remaining - emitted
    starts = np.concatenate(starts)
    lengths = np.concatenate(lengths)
    # Merge contiguous runs, such as when the same queue is scheduled twice in a row.
    group_starts = np.flatnonzero(
        np.append(True, starts[1:] != (starts + lengths)[:-1])
    )
    return starts[group_starts], np.add.reduceat(lengths, group_starts)


def _schedule_block(parts: pa.Table, sequence_length: int) -> pa.Table:
    """Return the ``lengths`` of each part's pieces and their offsets (``places``) in the packed token stream."""
    parts = parts.sort_by([("source", "ascending"), ("begin", "ascending")])
    queue_ids = pc.dictionary_encode(
        parts["source"].combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()
    queue_heads = np.flatnonzero(np.diff(queue_ids, prepend=-1))
    token_counts = parts["tokens"].to_numpy()
    initial_state = (
        parts[name].to_numpy()[queue_heads] for name in ("quantum", "deficit")
    )
    run_starts, run_lengths = _deficit_round_robin(
        np.add.reduceat(token_counts, queue_heads), *initial_state
    )

    run_positions = parts["block_start"][0].as_py() + lengths_to_offsets(run_lengths)
    sequence_starts = np.arange(
        run_positions[0] + -run_positions[0] % sequence_length,
        run_positions[-1],
        sequence_length,
    )
    run_idx = np.searchsorted(run_positions, sequence_starts, side="right") - 1
    part_starts = lengths_to_offsets(token_counts)
    splits = np.unique(
        np.concatenate(
            [
                part_starts,
                run_starts,
                run_starts[run_idx] + sequence_starts - run_positions[run_idx],
            ]
        )
    )

    run_order = np.argsort(run_starts)
    run_idx = run_order[
        np.searchsorted(run_starts[run_order], splits[:-1], side="right") - 1
    ]
    positions = run_positions[run_idx] + splits[:-1] - run_starts[run_idx]
    list_offsets = np.searchsorted(splits, part_starts)
    key_columns = {name: parts[name] for name in ("row", "occurrence", "block")}
    return pa.table(
        key_columns
        | {
            "lengths": to_list_array(np.diff(splits), list_offsets),
            "places": to_list_array(positions, list_offsets),
        }
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> dict:
    row_idx = np.repeat(np.arange(len(batch)), get_lengths(batch["lengths"]))
    lengths, positions = (
        batch[name].flatten().to_numpy() for name in ("lengths", "places")
    )
    # Merge adjacent pieces that were split only by a block boundary.
    is_continuation = (
        (row_idx[1:] == row_idx[:-1])
        & (positions[1:] == (positions + lengths)[:-1])
        & (positions[1:] % sequence_length > 0)
    )
    group_starts = np.flatnonzero(np.append(True, ~is_continuation))
    row_idx, positions, lengths = (
        row_idx[group_starts],
        positions[group_starts],
        np.add.reduceat(lengths, group_starts),
    )
    offsets = lengths_to_offsets(lengths)
    return {
        name: batch[name].take(row_idx)
        for name in ("doc_id", "occurrence", "source", "doc_tokens")
    } | {
        "start": offsets[:-1]
        - lengths_to_offsets(batch["doc_tokens"].to_numpy())[row_idx],
        "length": lengths,
        "sequence_id": positions // sequence_length,
        "offset": positions % sequence_length,
        "ids": to_binary_array(
            get_bytes_and_offsets(batch["ids"])[0].view(id_type).astype("<u4"), offsets
        ),
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 2048,
    shares: Mapping[str | None, float] | None = None,
    window_sequences: int = 1,
    end_id: int = 1,
    seed: int = 0,
    block_windows: int = 128,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill all sequences but the last.

    Returns one row per piece with ``doc_id``, ``occurrence``, ``source``, ``doc_tokens``, ``start`` (offset in the
    document), ``length``, ``sequence_id``, ``offset`` (offset in the sequence), and ``ids`` (little-endian 32-bit
    integers). Every input row is packed, and null text is treated as empty. ``occurrence`` is a zero-based index that
    distinguishes rows with a duplicate or null ``doc_id``. A null ``source`` is treated as a separate source.

    ``shares`` sets the target proportions. Unlisted sources use their fraction of the total token count, so by default
    all queues are exhausted together. If one is exhausted early, the remaining sources fill the gap. The proportions
    hold in every window of ``window_sequences`` sequences, and larger windows split documents less often. The result
    is independent of both the partitioning of ``docs`` and ``block_windows``, the number of windows a task schedules
    at a time.
    """
    if (
        min(
            [sequence_length, window_sequences, block_windows, *(shares or {}).values()]
        )
        <= 0
    ):
        raise ValueError("Lengths and shares must be positive")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)
    encoded, metrics = materialize_measured(
        _encode_documents(docs, encoder, end_id),
        rows=F.count("*"),
        tokens=F.sum("doc_tokens"),
    )
    doc_sizes = encoded.drop("ids")
    quanta = _compute_quanta(
        doc_sizes,
        metrics["tokens"] or 1,
        shares or {},
        sequence_length * window_sequences,
    )
    parts = _split_at_block_boundaries(
        _build_source_queues(doc_sizes, metrics["rows"], quanta, seed), block_windows
    )

    def schedule(block: pa.Table) -> pa.Table:
        return _schedule_block(block, sequence_length)

    scheduled = parts.groupBy("block").applyInArrow(
        schedule,
        "row long, occurrence long, block long, lengths array<long>, places array<long>",
    )
    layouts = (
        scheduled.groupBy("row", "occurrence")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "lengths", "places"))).alias(
                "parts"
            )
        )
        .selectExpr(
            "row",
            "occurrence",
            "flatten(parts.lengths) as lengths",
            "flatten(parts.places) as places",
        )
    )
    # This is the only shuffle of the token IDs. Use a shuffle hash join to avoid sorting them.
    return map_slices(
        encoded.join(layouts.hint("shuffle_hash"), "row"),
        partial(
            _split_into_pieces, id_type=encoder.id_type, sequence_length=sequence_length
        ),
        "doc_id long, occurrence long, source string, doc_tokens long, start long, length long, "
        "sequence_id long, offset long, ids binary",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pieces`` into training rows with ``sequence_id``, ``n_tokens``, ``piece_offsets``, and ``ids``.

    ``ids`` is an integer array. A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )

    def assemble_batch(batch: pa.RecordBatch) -> dict:
        n_tokens = batch["n_tokens"].to_numpy()
        pad_lengths = np.where(n_tokens & (n_tokens - 1), sequence_length - n_tokens, 0)
        ids = get_bytes_and_offsets(batch["ids"].flatten())[0].view("<i4")
        padded_ids = np.insert(ids, np.repeat(np.cumsum(n_tokens), pad_lengths), pad_id)
        return {
            "ids": to_list_array(padded_ids, lengths_to_offsets(n_tokens + pad_lengths))
        }

    return map_slices(
        sequences.selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset as piece_offsets",
            "pieces.ids as ids",
        ),
        assemble_batch,
        "sequence_id long, n_tokens long, piece_offsets array<long>, ids array<int>",
        "ids",
    )
