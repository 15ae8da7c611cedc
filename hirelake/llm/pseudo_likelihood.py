"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each word is masked in turn and predicted from its left and right context by a ``window_network``. A document's score
is the sum of the log-probabilities. The model is trained on all documents: words are counted over the whole corpus,
then at each step every task trains a replica of the network on its partition and the parameters are averaged.
Scores therefore vary slightly with the partitioning.

The network's size is fixed by its ``NetworkShape``, and all but the most frequent words map to one rare-word class.
The last level of the hierarchical output predicts a word within that class from its count. Word counts grow with
the corpus, so they stay in a distributed table that is joined to each document's rare words.

A word is an alphanumeric run with A to Z lowercased. Null text has no words. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from hirelake.llm.arrays import (
    from_list_array,
    look_up,
    element_row_indices,
    find_runs,
    to_list_array,
)
from hirelake.llm.texts import TextBuffer, split_batches
from hirelake.llm.window_network import NetworkShape, WindowNetwork
from hirelake.scratch import settled, staged

STEPS_PER_EPOCH = 3
LEARNING_RATE = 0.01

_WORDS_PER_BATCH = 1 << 21
_PARAMETERS_PER_ROW = 1024


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. ``words`` holds the hashes for ids 1 and up; id 0 is the rare-word class.

    ``word_counts`` has ``(word, count)`` for every word in the corpus and is valid for the lifetime of the session.
    ``counts`` holds the count of each id; id 0 includes a pseudocount of 1 for words not seen in the corpus.
    """

    shape: NetworkShape
    words: np.ndarray
    counts: np.ndarray
    word_counts: DataFrame
    parameters: np.ndarray

    def network(self) -> WindowNetwork:
        """Build a network from this model's parameters."""
        return WindowNetwork(self.shape, self.parameters, self.counts)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count of each text and the concatenated word ids."""
        lengths, hashes = _word_hashes(column)
        return lengths, self._ids(hashes)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, log_likelihood, pseudo_perplexity)`` for every row, in input order.

        The probability of id 0 is split among rare words in proportion to their counts; unseen words get a count
        of 1. A text with no words has a log-likelihood of 0 and a null perplexity. Other columns are ignored.
        """
        # Ids may be duplicated or null, so add a surrogate key and stage the rows to keep it stable.
        staged_df = staged(
            self._network_scores(docs).withColumn("row", monotonically_increasing_id())
        )
        rare_words = staged_df.select("row", inline(arrays_zip("word", "times")))
        rare_counts = rare_words.join(self.word_counts.hint("merge"), "word", "left")
        in_class_prob = coalesce("count", lit(1)) / float(self.counts[0])
        rare_scores = rare_counts.select(
            "row", (col("times") * log(in_class_prob)).alias("log_likelihood")
        )
        partials = staged_df.drop("word", "times").unionByName(
            rare_scores, allowMissingColumns=True
        )
        doc_aggs = [F.max(name).alias(name) for name in ("doc_id", "n_tokens")]
        scored = (
            partials.groupBy("row")
            .agg(*doc_aggs, F.sum("log_likelihood").alias("log_likelihood"))
            .orderBy("row")
        )
        return scored.drop("row").withColumn(
            "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )

    def for_tasks(self) -> MaskedModel:
        """Return a copy without ``word_counts``, since a DataFrame cannot be serialised into a task closure."""
        return replace(self, word_counts=None)

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        return look_up(hashes, self.words, np.arange(1, len(self.words) + 1), default=0)

    def _network_scores(self, docs: DataFrame) -> DataFrame:
        """Score each row without the last output level, and list its rare words (``word``) and counts (``times``)."""
        model = self.for_tasks()

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = model.network()
            for batch in split_batches(batches):
                lengths, hashes = _word_hashes(batch["text"])
                ids = model._ids(hashes)
                rows = element_row_indices(lengths)
                totals = np.bincount(
                    rows, network.log_probabilities(lengths, ids), len(lengths)
                ).astype(np.float64)
                scores = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "log_likelihood": totals,
                }
                yield pa.record_batch(
                    scores
                    | _word_counts_per_text(
                        rows[ids == 0], hashes[ids == 0], len(lengths)
                    )
                )

        schema = "doc_id long, n_tokens long, log_likelihood double, word array<long>, times array<long>"
        return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            score_batches, schema
        )


def fit_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    steps: int = STEPS_PER_EPOCH,
    rate: float = LEARNING_RATE,
    seed: int = 0,
) -> MaskedModel:
    """Train on the ``text`` of all rows, split into ``steps`` subsets per epoch, with linear learning rate decay."""
    texts = docs.select("text")
    model = MaskedModel(
        shape,
        *_build_vocabulary(texts, shape.vocabulary),
        shape.initial_parameters(seed),
    )
    for global_step in range(epochs * steps):
        epoch, step = divmod(global_step, steps)
        step_texts = texts.filter(
            pmod(xxhash64(lit(seed + epoch), "text"), lit(steps)) == step
        )
        decayed_rate = rate * (1 - global_step / (epochs * steps))
        model = replace(
            model,
            parameters=_train_and_average(
                step_texts, model.for_tasks(), decayed_rate, global_step
            ),
        )
    return model


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer(column).lower_ascii()
    words = texts.words(texts.is_alphanumeric())
    return np.diff(words.offsets), texts.hashes(words.starts, words.lengths).view(
        np.int64
    )


def _word_counts_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> dict[str, pa.ListArray]:
    """Return the distinct words of each text and their occurrence counts."""
    words, word_indices = np.unique(hashes, return_inverse=True)
    pairs, counts = np.unique(text_indices << 32 | word_indices, return_counts=True)
    lengths = np.bincount(pairs >> 32, minlength=num_texts)
    return {
        "word": to_list_array(lengths, words[pairs.astype(np.uint32)]),
        "times": to_list_array(lengths, counts),
    }


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(chunks)
        chunks.clear()
        words.sort()
        run_starts, counts = find_runs(words)
        return pa.record_batch({"word": words[run_starts], "count": counts})

    buffer, num_buffered = [], 0
    for batch in split_batches(batches):
        buffer.append(_word_hashes(batch["text"])[1])
        if (num_buffered := num_buffered + len(buffer[-1])) >= _WORDS_PER_BATCH:
            num_buffered = 0
            yield flush_counts(buffer)
    if buffer:
        yield flush_counts(buffer)


def _build_vocabulary(
    texts: DataFrame, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Return the most frequent words, the count of each id, and the full word count table."""
    counts = (
        texts.mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = settled(counts)
    (total,) = counts.agg(F.sum("count")).first()
    top_words = counts.orderBy(desc("count"), "word").limit(vocab_size - 1).toArrow()
    counts_by_id = np.zeros(vocab_size)
    counts_by_id[1 : len(top_words) + 1] = top_words["count"].to_numpy()
    counts_by_id[0] = (total or 0) - counts_by_id.sum() + 1
    return top_words["word"].to_numpy(), counts_by_id, counts


def _train_and_average(
    texts: DataFrame, model: MaskedModel, rate: float, seed: int
) -> np.ndarray:
    """Train one replica per partition and return the average of their parameters, weighted by word count."""
    num_params = len(model.parameters)
    num_rows = -(-num_params // _PARAMETERS_PER_ROW)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, num_words = model.network(), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in split_batches(batches):
            lengths, ids = model.encode(batch["text"])
            network.learn(lengths, ids, rate, rng)
            num_words += len(ids)
        if num_words:
            delta = np.pad(
                network.parameters - model.parameters,
                (0, -num_params % _PARAMETERS_PER_ROW),
            )
            yield _build_update_batch(
                np.arange(num_rows), np.full(num_rows, num_words), delta
            )

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_rows, _PARAMETERS_PER_ROW))
        weights = np.zeros(num_rows, np.int64)
        for batch in batches:
            deltas = from_list_array(batch["change"])[1].reshape(
                -1, _PARAMETERS_PER_ROW
            )
            for row, weight, delta in zip(
                batch["row"].to_pylist(), batch["words"].to_pylist(), deltas
            ):
                sums[row] += np.float64(weight) * delta
                weights[row] += weight
        rows = np.flatnonzero(weights)
        yield _build_update_batch(
            rows,
            weights[rows],
            (sums[rows] / weights[rows, None]).astype(np.float32).ravel(),
        )

    schema = "row long, words long, change array<float>"
    update = (
        texts.mapInArrow(train, schema)
        .repartition("row")
        .mapInArrow(average, schema)
        .toArrow()
        .sort_by("row")
    )
    return (
        model.parameters + from_list_array(update["change"])[1][:num_params]
        if len(update)
        else model.parameters
    )


def _build_update_batch(
    rows: np.ndarray, word_counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    delta_lists = to_list_array(np.full(len(rows), _PARAMETERS_PER_ROW), deltas)
    return pa.record_batch({"row": rows, "words": word_counts, "change": delta_lists})
