"""Pack document pieces into training sequences to reduce padding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from parcelake.llm.cutting_stock import plan_patterns
from parcelake.llm.tables import store
from parcelake.llm.tokenizing import ID_TYPE
from parcelake.operators.ordered import scan_in_order

_MAX_SIZES = 256
_SLOT_COLUMNS = ("_size", "_first_rank", "_last_rank", "_copies", "_first_sequence")


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``max_length``; any other
    length raises ``ValueError``. Other columns are passed through. Pieces are never split.

    Lengths are rounded up to at most 256 sizes, which bounds the collected histogram and the
    broadcast plan. The pieces of each size are ranked in slices, so any number is supported, and
    fill the plan's slots in rank order. Ties and duplicate rows each get their own slot.
    """
    bin_width = -(-max_length // _MAX_SIZES)
    capacity = max_length // bin_width
    length = col("length")
    size = when(
        length.between(1, max_length), least(ceil(length / bin_width), lit(capacity))
    )
    binned = store(pieces.withColumns({"_size": size, "_pieces": lit(1)}))
    histogram = dict(binned.groupBy("_size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}."
        )
    # Use Arrow, because a list of rows would start a second Python worker pool on the executors.
    plan = np.array(list(_plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, plan.T)))
    )

    rank = col("running__pieces")
    ranked = scan_in_order(binned, ["_size"], ["doc_id", "start"], sums=["_pieces"])
    sequence_index = call_function("div", rank - col("_first_rank"), col("_copies"))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("_size"), rank)
    return (
        ranked.join(broadcast(slots), "_size")
        .filter(rank.between(col("_first_rank"), col("_last_rank")))
        .withColumn("sequence_id", col("_first_sequence") + sequence_index)
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
        .select(*pieces.drop("sequence_id", "offset").columns, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``max_length``, unless the token count is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    n_tokens = F.sum("length")
    token_ids = aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(max_length).cast("int")
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return packed.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        pieces["offset"].alias("offsets"),
        rpad(token_ids, padded_length * ID_TYPE.itemsize, padding).alias("ids"),
    )


def _plan_slots(
    histogram: dict[int, int], capacity: int
) -> list[tuple[int, int, int, int, int]]:
    """Assign a rank range and first sequence id to each size in each packing pattern."""
    slots = []
    assigned_counts = dict.fromkeys(histogram, 0)
    next_sequence_id = 0
    for pattern, num_sequences in plan_patterns(histogram, capacity).items():
        for size, copies in pattern:
            slots.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    assigned_counts[size] + copies * num_sequences,
                    copies,
                    next_sequence_id,
                )
            )
            assigned_counts[size] += copies * num_sequences
        next_sequence_id += num_sequences
    return slots
