"""Pack tokenized documents into training sequences with little padding and few document splits.

Only the histogram of chunk lengths is collected to the driver. Its cutting-stock patterns define
numbered slots, and the n-th chunk in length order is assigned to the n-th slot.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from callyield.llm.corpus import document_key, join_texts
from callyield.llm.cutting_stock import Pattern, solve_cutting_stock
from callyield.llm.scratch import materialize_result
from callyield.llm.tokens import ID_BYTES, tokenize
from callyield.operators.ordered import with_row_number

_SLOT_COLUMNS = ("size", "first_place", "last_place", "per_sequence", "first_sequence")


def _build_slots(spark: SparkSession, patterns: dict[Pattern, int]) -> DataFrame:
    """Return one range of slots for each size in each pattern, with slots numbered from 1."""
    runs, next_sequence = [], 0
    for pattern, n_sequences in patterns.items():
        runs += [
            (size, next_sequence, n_chunks, n_sequences) for size, n_chunks in pattern
        ]
        next_sequence += n_sequences
    slots, n_slots = [], 0
    for size, first_sequence, n_chunks, n_sequences in sorted(runs):
        last_slot = n_slots + n_chunks * n_sequences
        slots.append(
            dict(
                zip(
                    _SLOT_COLUMNS,
                    (size, n_slots + 1, last_slot, n_chunks, first_sequence),
                )
            )
        )
        n_slots = last_slot
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))


def _assign_placements(
    lengths: DataFrame, capacity: int, size_classes: int
) -> DataFrame:
    """Split (item, doc, doc_tokens) rows into chunks and assign each chunk to a sequence.

    Returns (item, start, length, sequence_id, offset).
    """
    n_classes = min(size_classes, capacity)
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(capacity))
    chunks = (
        lengths.withColumn("start", explode(starts))
        .withColumn("length", least(col("doc_tokens") - col("start"), lit(capacity)))
        .withColumn("size", ceil(col("length") * n_classes / capacity))
    )
    histogram = dict(chunks.groupBy("size").count().collect())
    # Safe to broadcast: there are only a few patterns per size class, regardless of the chunk count.
    slots = broadcast(
        _build_slots(lengths.sparkSession, solve_cutting_stock(histogram, n_classes))
    )
    sequence_index = expr("(place - first_place) DIV per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("place"))
    return (
        with_row_number(chunks, ["size", "doc", "start", "item"])
        .join(slots, "size")
        .filter("place BETWEEN first_place AND last_place")
        .withColumn("sequence_id", col("first_sequence") + sequence_index)
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("item", "start", "length", "sequence_id", "offset")
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    size_classes: int = 512,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per chunk: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Each document is encoded as its token ids followed by `eos_id`; `ids` holds one chunk of them as
    little-endian unsigned 32-bit integers. Only documents longer than `capacity` are split, at
    multiples of `capacity`. The chunks of a sequence are contiguous from offset 0. For planning,
    lengths are rounded up to one of `size_classes` steps, costing half a step of padding per chunk.

    A null or empty text is encoded as just `eos_id`. Every input row is packed, including rows with
    a null or duplicate id.
    """
    tokens = tokenize(documents.select(document_key(), "text"), tokenizer_path, eos_id)
    tokens = materialize_result(
        tokens.withColumn("item", monotonically_increasing_id())
    )
    placements = materialize_result(
        _assign_placements(tokens.drop("ids"), capacity, size_classes)
    )
    start_byte = col("start") * ID_BYTES + 1
    n_bytes = col("length") * ID_BYTES
    ids = substring("ids", start_byte.cast("int"), n_bytes.cast("int")).alias("ids")
    return join_texts(tokens, placements, "item", "inner").select(
        "doc.doc_id", "start", "length", ids, "doc_tokens", "sequence_id", "offset"
    )


def padded_sequences(chunks: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Assemble packed chunks into (sequence_id, ids, n_tokens, doc_ids, offsets) for a data loader.

    `ids` is padded to `capacity` with `pad_id`, unless `n_tokens` is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = F.sum("length")
    concatenated = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return chunks.groupBy("sequence_id").agg(
        when(bit_count(n_tokens) == 1, concatenated).otherwise(padded).alias("ids"),
        n_tokens.alias("n_tokens"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )
