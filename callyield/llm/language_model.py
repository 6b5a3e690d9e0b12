"""Score documents with a language model trained on the corpus itself.

All training tokens are counted exactly. The most frequent get their own ids in a log-bilinear
model. The rest share one id and split its probability by their add-one smoothed counts, so the
model is a normalized distribution over the full vocabulary plus one unknown token.

Counts for a bounded number of frequent tokens are broadcast to tasks. The long tail, which has no
hot keys, is looked up with a join. Tokens are compared by 64-bit hash.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from callyield.llm.log_bilinear import LogBilinear, build_context_windows
from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.llm.words import TokenizedTexts, list_column, map_texts, iter_chunks
from callyield.operators.joins import join_skewed
from callyield.session import distribute_package

_END_TOKEN, _RARE_ID = 0, 0
_COUNTING_CHUNK_BYTES = 4 * 1024 * 1024
_WARM_UP_DIVISOR = 16
_REPLICAS_PER_TASK = 256
_REPLICA_SCHEMA = "replica int, n_tokens bigint, weights binary"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token after each text, and the offsets of the texts."""
    words = TokenizedTexts(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class _TaskModel:
    """Model state broadcast to tasks: the frequent tokens by descending count, and the network."""

    tokens: pd.Index
    counts: np.ndarray
    n_modelled: int
    network: LogBilinear
    weights: np.ndarray

    def examples(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.where(ranks < self.n_modelled, ranks + 1, _RARE_ID)
        return (
            build_context_windows(
                ids, offsets, self.network.context, self.network.start_id
            ),
            ids,
        )

    def train(
        self, batches: Iterable[pa.RecordBatch], replica_id: int
    ) -> Iterator[pa.RecordBatch]:
        tokenized = (_tokenize(chunk["text"]) for chunk in iter_chunks(batches))
        examples = (
            self.examples(self.tokens.get_indexer(tokens), offsets)
            for tokens, offsets in tokenized
        )
        yield from _serialize_replica(
            replica_id, *self.network.train(self.weights, examples, replica_id)
        )

    def score(self, texts: pa.Array) -> list:
        tokens, offsets = _tokenize(texts)
        ranks = self.tokens.get_indexer(tokens)
        gains = self.network.log_gains(self.weights, *self.examples(ranks, offsets))
        log_counts = np.log10(np.append(self.counts, 0)[ranks] + 1)
        tail_indices = np.flatnonzero(ranks < 0)
        return [
            np.diff(offsets),
            np.add.reduceat(log_counts, offsets[:-1]),
            np.add.reduceat(gains, offsets[:-1]) / math.log(10),
            list_column(tail_indices.searchsorted(offsets), tokens[tail_indices]),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` is a materialized (token, count) table of all `n_tokens` tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    in_tasks: _TaskModel


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _COUNTING_CHUNK_BYTES):
        tokens, counts = np.unique(_tokenize(chunk["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens, "count": counts})


def _serialize_replica(
    replica_id: int, weights: np.ndarray, n_tokens: int
) -> Iterator[pa.RecordBatch]:
    if n_tokens:
        columns = (
            pa.array([replica_id], pa.int32()),
            [n_tokens],
            [weights.astype("f4").tobytes()],
        )
        yield pa.record_batch(list(columns), ["replica", "n_tokens", "weights"])


def _average_replicas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average a partition's replicas into one, weighted by their training token counts."""
    weighted_sum, n_tokens = 0.0, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += row["n_tokens"] * np.frombuffer(row["weights"], "f4").astype(
            float
        )
        n_tokens += row["n_tokens"]
    yield from _serialize_replica(
        TaskContext.get().partitionId(), weighted_sum / max(n_tokens, 1), n_tokens
    )


def _train_distributed(texts: DataFrame, model: _TaskModel) -> _TaskModel:
    """Train one model replica per partition, then average the replicas by tree aggregation."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    replicas = texts.mapInArrow(
        lambda batches: broadcast_model.value.train(
            batches, TaskContext.get().partitionId()
        ),
        _REPLICA_SCHEMA,
    )
    n_replicas = texts.rdd.getNumPartitions()
    while n_replicas > 1:
        n_replicas = math.ceil(n_replicas / _REPLICAS_PER_TASK)
        replicas = replicas.repartitionById(n_replicas, "replica").mapInArrow(
            _average_replicas, _REPLICA_SCHEMA
        )
    for row in replicas.collect():
        weights = np.frombuffer(row.weights, "f4").reshape(model.weights.shape)
        model = replace(model, weights=weights)
    return model


def train_language_model(
    documents: DataFrame,
    vocabulary_size: int = 4096,
    context: int = 3,
    dimensions: int = 16,
    counts_in_tasks: int = 2**18,
) -> LanguageModel:
    """Train on every token of every row: its words, with A-Z lowercased, plus an end token.

    Words are split on ASCII whitespace, and null texts are treated as empty. The network has
    `vocabulary_size` token ids and conditions on the previous `context` tokens. Replicas are first
    averaged after a small warm-up split so that their embedding dimensions stay aligned.
    """
    distribute_package(documents.sparkSession)
    texts = documents.select("text")
    counts = materialize_result(
        texts.mapInArrow(_count_tokens, "token bigint, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    top_counts = counts.orderBy(desc("count"), "token").limit(counts_in_tasks).toArrow()
    tokens, frequencies = (column.to_numpy() for column in top_counts.columns)
    vocab_counts = frequencies[: vocabulary_size - 1] + 1
    rare_count = n_tokens + n_distinct + 1 - vocab_counts.sum()
    network = LogBilinear(
        np.insert(vocab_counts, _RARE_ID, rare_count), context, dimensions
    )
    model = _TaskModel(
        pd.Index(tokens),
        frequencies,
        len(vocab_counts),
        network,
        network.initial_weights(),
    )
    is_warm_up = pmod(xxhash64("text"), lit(_WARM_UP_DIVISOR)) == 0
    for split in (texts.where(is_warm_up), texts.where(~is_warm_up)):
        model = _train_distributed(split, model)
    return LanguageModel(counts, n_tokens, n_distinct, model)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for each input row.

    `score` is the text's log10 probability under the model, and `base_score` is the same under an
    add-one smoothed unigram model. `n_known` counts the tokens seen in training. A null or empty
    text has only the end token. Ids are passed through unchanged, including nulls and duplicates.
    A model trained on an empty corpus has only the unknown token and scores every text 0.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model.in_tasks)
    score_schema = "n_tokens bigint, log_counts double, gain double, tail array<bigint>"
    with ScratchDirectory(documents.sparkSession) as scratch:
        scored = scratch.store_items(
            map_texts(
                documents.select("doc_id", "text"),
                lambda t: broadcast_model.value.score(t),
                score_schema,
            )
        )
        tail_tokens = scored.select("item", explode("tail").alias("token"))
        tail_stats = (
            join_skewed(tail_tokens, model.counts, "token")
            .groupBy("item")
            .agg(
                count("*").alias("tail_known"),
                F.sum(log10(col("count") + 1)).alias("tail_log_counts"),
            )
        )
        log_total = math.log10(model.n_tokens + model.n_distinct + 1)
        base = (
            col("log_counts")
            + zeroifnull("tail_log_counts")
            - col("n_tokens") * log_total
        )
        return materialize_result(
            scored.withColumn("tail", size("tail"))
            .join(tail_stats, "item", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("tail") + zeroifnull("tail_known")).alias(
                    "n_known"
                ),
                base.alias("base_score"),
                (base + col("gain")).alias("score"),
            )
        )
