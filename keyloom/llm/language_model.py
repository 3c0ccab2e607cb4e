"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
The model uses interpolated absolute discounting, with a discount of one:

    P(w | h) = (count(h w) - 1 + followers(h) * P(w | shorter h)) / (surplus(h) + followers(h))

`followers` is the number of distinct tokens seen after a context, and `surplus` is the sum of their
discounted counts. An n-gram seen once has a discounted count of zero and is not stored in the filter,
which also limits overfitting to the training texts. All three statistics are read by membership probes.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    grouped_hashes,
    lookup_sorted,
    expand_ranges,
    fast_mod,
    run_bounds,
    segment_sum,
    to_list_array,
    unique_index_and_inverse,
)
from keyloom.llm.bloom import (
    COUNTS_SCHEMA,
    REQUEST_SCHEMA,
    LogFrequencyFilter,
    answered_levels,
    levels_to_counts,
    build_counts_row,
    count_to_level,
    pack_counts,
    read_levels,
    build_lookup_requests,
    count_filter_entries,
)
from keyloom.llm.exchange import (
    Records,
    estimate_word_count,
    from_binary,
    reduce_by_hash,
    to_binary,
)
from keyloom.llm.frames import (
    WIDE_CHUNK_BYTES,
    get_broadcast_threshold,
    chunks,
    iter_chunks,
    limit_arrow_batch_size,
    stage,
    checkpoint_and_count,
    sanitize_text,
    with_computed_columns,
    workspace,
)
from keyloom.llm.words import split_words
from keyloom.operators.frames import union_all

# Additive smoothing constant for the exact unigram baseline.
BASELINE_PSEUDOCOUNT = 0.1

# End-of-text token, also used as the context of a text's first word.
_BOUNDARY_TOKEN = 1
# Salts combined with a context's key to derive the keys of its two statistics. Tokens only use 32-bit values.
_SURPLUS, _FOLLOWERS = 1 << 32, 2 << 32
_PARTIAL_COLUMNS = {
    "n_tokens": "long",
    "score": "double",
    "known": "long",
    "gain": "double",
    "rare": "array<long>",
}
_PARTIAL_SCHEMA = ", ".join(map(" ".join, _PARTIAL_COLUMNS.items()))

# N-grams are several times larger than their text. Above this word count they are shuffled in multiple passes, each
# freeing its files before the next begins. The number of passes is capped because each one rereads the filter.
_WORDS_PER_PASS = 1 << 23
_MAX_PASSES = 12

# Hashing words and n-grams is faster in batches whose arrays fit in the CPU cache.
_PIECE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model. `vocabulary` holds exact counts (key, count) in `types` rows that sum to `tokens`."""

    order: int
    filter: LogFrequencyFilter
    vocabulary: DataFrame
    tokens: int
    types: int


def fit_language_model(
    docs: DataFrame, order: int = 3, bits_per_entry: float = 12
) -> LanguageModel:
    """Count the n-grams in the `text` column and store their statistics in a Bloom filter sized to fit them.

    A null or empty text counts as one end token, and duplicate rows are all counted. Each order is shuffled once,
    with n-gram counts pre-aggregated per chunk of text. Only the vocabulary and the filter remain on disk.
    """
    if order < 1:
        raise ValueError("the order of a language model is at least 1")
    texts = docs.select(sanitize_text())
    vocabulary, token_count = checkpoint_and_count(_count_tokens(texts), F.col("count"))
    discounted = vocabulary.filter("count > 1").select(
        "key", (F.col("count") - 1).alias("count")
    )
    with workspace(docs.sparkSession) as stage_temp:
        contexts = stage_temp(pack_counts(discounted))
        statistics = [contexts]
        for length in range(2, order + 1):
            # Longer n-grams benefit less from pre-aggregation within a chunk, so allow more passes.
            num_passes = _get_num_passes(token_count, most=length - 1)
            pass_counts = [
                stage_temp(
                    _count_repeated_ngrams(texts, length, token_count, i, num_passes)
                )
                for i in range(num_passes)
            ]
            repeated = union_all(pass_counts)
            statistics.append(
                stage_temp(_compute_context_statistics(contexts, repeated))
            )
            contexts = repeated.drop("contexts")
            statistics.append(contexts)
        bloom_filter = LogFrequencyFilter.build_packed(
            union_all(statistics), bits_per_entry
        )
    return LanguageModel(
        order, bloom_filter, vocabulary, token_count, vocabulary.count()
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int | None = None,
    max_broadcast_words: int = 1 << 21,
) -> DataFrame:
    """Return one row (doc_id, n_tokens, n_known, base_score, score, perplexity) per row of `docs`.

    `score` is the model's log10 probability of the text. `base_score` is the log10 probability under an exact
    unigram model with additive smoothing, and `n_known` is the number of tokens seen in training.

    The filter is broadcast if it fits in `max_broadcast_bytes`, which defaults to the session's broadcast join
    threshold. Otherwise, lookups are shuffled to its shards and no process loads the entire filter. Exact
    counts are broadcast for at most `max_broadcast_words` frequent words and joined for the rest. Neither
    limit affects the results.

    A null or empty text counts as one end token. Null and duplicate ids pass through unchanged, and other
    columns are ignored. A model fitted on no rows gives every text probability 1.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", sanitize_text())
    min_level = _get_min_broadcast_level(model.vocabulary, max_broadcast_words)
    frequent = (
        model.vocabulary.filter(count_to_level("count") >= min_level)
        .toArrow()
        .sort_by("key")
    )
    frequent = sc.broadcast((frequent["key"].to_numpy(), frequent["count"].to_numpy()))
    score = partial(_score_chunk, model.order, model.tokens, model.types, frequent)

    if max_broadcast_bytes is None:
        max_broadcast_bytes = get_broadcast_threshold(docs.sparkSession)
    if model.filter.size_in_bytes <= max_broadcast_bytes:
        filter_bits = sc.broadcast(model.filter.to_array())
        scored = with_computed_columns(
            texts,
            lambda chunk: score(chunk, partial(read_levels, filter_bits.value)),
            _PARTIAL_SCHEMA,
        )
        scored = _checkpoint_scores(scored)
        filter_bits.destroy()
    else:
        scored = _score_with_sharded_lookup(texts, model, score)
    frequent.destroy()

    rare_words = model.vocabulary.filter(count_to_level("count") < min_level)
    rare_scores = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(rare_words, "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / BASELINE_PSEUDOCOUNT)).alias(
                "rare_gain"
            ),
        )
    )
    unseen_log_prob = -math.log10(model.tokens / BASELINE_PSEUDOCOUNT + model.types + 1)
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + null_to_zero("rare_known")).alias("n_known"),
        (
            F.col("n_tokens") * unseen_log_prob
            + F.col("gain")
            + null_to_zero("rare_gain")
        ).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _Tokens:
    """A batch of tokenized texts, each wrapped in boundary tokens. The leading one is used only as context."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        self.lengths = words.counts() + 2
        self.places = expand_ranges(np.zeros(len(texts), np.int64), self.lengths)
        self.hashes = np.full(len(self.places), _BOUNDARY_TOKEN, np.uint64)
        is_word = self.places > 0
        is_word[np.cumsum(self.lengths) - 1] = False
        self.hashes[is_word] = words.hashes()

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, per length up to `order`; 0 if too few tokens precede."""
        keys = [self.hashes]
        token_hashes = self.hashes & 0xFFFFFFFF
        for length in range(2, order + 1):
            keys.append(combine_hashes(np.roll(keys[-1], 1), token_hashes))
            keys[-1][self.places < length - 1] = 0
        return keys


def _map_token_batches(
    texts: pa.Array, func: Callable[[_Tokens], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Tokenize `texts` in small batches, apply `func` to each, and concatenate the resulting arrays."""
    results = [
        func(_Tokens(texts[batch_slice])) for batch_slice in chunks(texts, _PIECE_BYTES)
    ]
    return [np.concatenate(parts) for parts in zip(*results)]


def _get_num_passes(word_count: float, most: int) -> int:
    return max(1, min(most, math.ceil(word_count / _WORDS_PER_PASS)))


def _sum_by_key(keys: np.ndarray, *amounts: np.ndarray) -> Records:
    """Group by key and sum each array in `amounts`."""
    order, group_bounds = grouped_hashes(keys.view(np.uint64))
    keys = keys.take(order.take(group_bounds[:-1]))
    return keys, (
        keys,
        *(
            np.diff(lengths_to_bounds(amount.take(order)).take(group_bounds))
            for amount in amounts
        ),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def emit(chunk):
        (hashes,) = _map_token_batches(
            chunk["text"], lambda tokens: [tokens.hashes[tokens.places > 0]]
        )
        keys, counts = np.unique(hashes, return_counts=True)
        return keys, (keys, counts)

    def finalize(*records):
        return pa.record_batch(list(_sum_by_key(*records)[1]), ["key", "count"])

    fields = {"keys": "long", "counts": "long"}
    return reduce_by_hash(
        texts,
        fields,
        emit,
        _sum_by_key,
        finalize,
        "key long, count long",
        estimate_word_count(texts),
    )


def _count_repeated_ngrams(
    texts: DataFrame, length: int, token_count: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Return discounted counts (`COUNTS_SCHEMA` plus `contexts`) for this pass's repeated n-grams of one length."""

    def select_pass_ngrams(tokens):
        *_, contexts, keys = tokens.ngrams(length)
        end_indices = np.flatnonzero(
            (tokens.places >= length - 1) & (fast_mod(keys, num_passes) == pass_index)
        )
        return (
            keys.take(end_indices),
            contexts.take(end_indices - 1),
            tokens.hashes.take(end_indices).astype(np.int32),
        )

    def emit(chunk):
        keys, contexts, last_tokens = _map_token_batches(
            chunk["text"], select_pass_ngrams
        )
        order, group_bounds = grouped_hashes(keys)
        first_idx = order.take(group_bounds[:-1])
        return keys.take(first_idx), (
            contexts.view(np.int64).take(first_idx),
            last_tokens.take(first_idx),
            np.diff(group_bounds),
        )

    def merge(contexts, last_tokens, counts):
        keys = combine_hashes(contexts.view(np.uint64), last_tokens.view(np.uint32))
        order, group_bounds = grouped_hashes(keys)
        first_idx = order.take(group_bounds[:-1])
        totals = np.diff(lengths_to_bounds(counts.take(order)).take(group_bounds))
        return keys.take(first_idx), (
            contexts.take(first_idx),
            last_tokens.take(first_idx),
            totals,
        )

    def finalize(*records):
        keys, (contexts, _, counts) = merge(*records)
        repeated_idx = np.flatnonzero(counts > 1)
        return build_counts_row(
            keys[repeated_idx], counts[repeated_idx] - 1
        ).append_column("contexts", to_binary(contexts[repeated_idx]))

    fields = {"contexts": "long", "lasts": "int", "counts": "int"}
    estimated_records = token_count / num_passes
    return reduce_by_hash(
        texts,
        fields,
        emit,
        merge,
        finalize,
        f"{COUNTS_SCHEMA}, contexts binary",
        estimated_records,
    )


def _compute_context_statistics(contexts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Return surplus and follower counts (`COUNTS_SCHEMA`) per context with a surplus; followers = count - surplus.

    Both inputs hold discounted counts: `contexts` for the contexts, and `repeated` for the n-grams that extend them.
    """

    def emit(batch):
        (keys, bounds), (counts, _) = from_binary(
            batch["keys"], np.uint64
        ), from_binary(batch["counts"], np.int64)
        is_extension = np.repeat(
            batch["extends"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        return _sum_by_key(keys, counts * ~is_extension, counts * is_extension)

    def finalize(*records):
        _, (keys, discounted, surplus) = _sum_by_key(*records)
        valid_idx = np.flatnonzero((discounted > 0) & (surplus > 0))
        keys = keys[valid_idx].view(np.uint64)
        counts = discounted[valid_idx] + 1
        surplus = surplus[valid_idx]
        statistic_keys = np.concatenate(
            [combine_hashes(keys, _SURPLUS), combine_hashes(keys, _FOLLOWERS)]
        )
        return build_counts_row(
            statistic_keys, np.concatenate([surplus, counts - surplus])
        )

    extensions = repeated.select(
        F.col("contexts").alias("keys"),
        "counts",
        "entries",
        F.lit(True).alias("extends"),
    )
    combined = contexts.withColumn("extends", F.lit(False)).unionByName(extensions)
    fields = {"keys": "long", "discounted": "long", "surplus": "long"}
    return reduce_by_hash(
        combined,
        fields,
        emit,
        _sum_by_key,
        finalize,
        COUNTS_SCHEMA,
        count_filter_entries(combined),
    )


def _get_min_broadcast_level(vocabulary: DataFrame, max_words: int) -> int:
    """Return the lowest count level reached by at most `max_words` words. Words seen once are cheaper to join."""
    total_words = 0
    for level, word_count in sorted(
        vocabulary.groupBy(count_to_level("count")).count().collect(), reverse=True
    ):
        total_words += word_count
        if total_words > max_words:
            return level + 1
    return 2


def _build_probe_keys(distinct_ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Build the filter lookup keys: unigrams, then the context statistics and n-grams for each higher order."""
    probes = [distinct_ngrams[0]]
    for contexts, ngrams in pairwise(distinct_ngrams):
        probes += [
            combine_hashes(contexts, _SURPLUS),
            combine_hashes(contexts, _FOLLOWERS),
            ngrams,
        ]
    return probes


def _score_chunk(
    order: int,
    token_count: int,
    types: int,
    frequent: Broadcast,
    texts: pa.Array,
    levels_of,
) -> tuple:
    """Compute `_PARTIAL_COLUMNS`: the model score, baseline terms for frequent words, and the other words' keys."""
    lengths, positions, *ngrams = _map_token_batches(
        texts, lambda tokens: [tokens.lengths, tokens.places, *tokens.ngrams(order)]
    )
    bounds = lengths_to_bounds(lengths)
    is_scored = positions > 0
    ngram_indices = [unique_index_and_inverse(keys, grouped_hashes) for keys in ngrams]
    probes = _build_probe_keys(
        [keys[unique_idx] for keys, (unique_idx, _) in zip(ngrams, ngram_indices)]
    )
    probe_levels = iter(
        np.split(
            levels_of(np.concatenate(probes)), np.cumsum([len(keys) for keys in probes])
        )
    )

    _, inverse = ngram_indices[0]
    exact_counts = (
        lookup_sorted(*frequent.value, probes[0].view(np.int64))[inverse] * is_scored
    )
    is_rare = is_scored & (exact_counts == 0)

    unique_levels = next(probe_levels)
    token_levels = unique_levels[inverse]
    # Distribute the discounted probability mass uniformly over the vocabulary plus one unknown token.
    probability = (
        np.minimum(
            1, (levels_to_counts(token_levels) + types / (types + 1)) / token_count
        )
        if token_count
        else 1.0
    )
    for length in range(2, order + 1):
        # Ignore filter hits whose prerequisite entry is absent. This removes most false positives.
        surplus = next(probe_levels) * (unique_levels > 0)
        followers = np.roll((next(probe_levels) * (surplus > 0)).take(inverse), 1)
        surplus = np.roll(surplus.take(inverse), 1)
        has_context = (positions >= length - 1) & (followers > 0)

        # Cap the level, since an n-gram cannot be more frequent than its suffix or its context.
        max_levels = np.minimum(token_levels, surplus) * has_context
        unique_idx, inverse = ngram_indices[length - 1]
        unique_levels = np.minimum(next(probe_levels), max_levels[unique_idx])
        token_levels = unique_levels[inverse]
        backoff = levels_to_counts(followers)
        smoothed = (
            levels_to_counts(token_levels) + backoff * probability
        ) / np.maximum(levels_to_counts(surplus) + backoff, 1)
        probability = np.where(has_context, smoothed, probability)

    return (
        lengths - 1,
        segment_sum(np.log10(probability) * is_scored, bounds),
        segment_sum(exact_counts > 0, bounds),
        segment_sum(np.log10(1 + exact_counts / BASELINE_PSEUDOCOUNT), bounds),
        to_list_array(
            ngrams[0][is_rare], lengths_to_bounds(segment_sum(is_rare, bounds))
        ),
    )


def _checkpoint_scores(scored: DataFrame, pass_index: int = 0) -> DataFrame:
    """Checkpoint `_PARTIAL_COLUMNS` with a `row` id that is unique across all passes."""
    row_id = F.monotonically_increasing_id() * _MAX_PASSES + pass_index
    return stage(scored.select("doc_id", *_PARTIAL_COLUMNS, row_id.alias("row")))


def _score_with_sharded_lookup(
    texts: DataFrame, model: LanguageModel, score
) -> DataFrame:
    """Score against a filter too large to broadcast, using one lookup request per chunk and shard.

    Each chunk is stored as one row, so lookup and scoring derive the same keys and responses can omit them.
    """
    order = model.order
    shards = model.filter.shards
    id_type = dict(texts.dtypes)["doc_id"]
    num_passes = _get_num_passes(estimate_word_count(texts), _MAX_PASSES)

    def pack_chunks(batches):
        for chunk in iter_chunks(batches, WIDE_CHUNK_BYTES):
            yield pa.record_batch(
                [to_list_array(column, [0, len(chunk)]) for column in chunk.columns],
                ["ids", "texts"],
            )

    def emit_requests(batches):
        for batch in batches:
            for chunk_id, chunk in zip(batch["chunk"].to_pylist(), batch["texts"]):
                ngrams = map(
                    np.sort,
                    _map_token_batches(
                        chunk.values, lambda tokens: tokens.ngrams(order)
                    ),
                )
                probes = _build_probe_keys(
                    [keys[run_bounds(keys)[:-1]] for keys in ngrams]
                )
                yield build_lookup_requests(chunk_id, np.concatenate(probes), shards)

    def score_from_responses(chunk, responses):
        columns = score(
            chunk["texts"][0].values, partial(answered_levels, responses, shards)
        )
        return pa.table(
            [chunk["ids"][0].values, *columns], ["doc_id", *_PARTIAL_COLUMNS]
        )

    def score_pass(pass_chunks: DataFrame) -> DataFrame:
        responses = model.filter.answer(
            pass_chunks.select("chunk", "texts").mapInArrow(
                emit_requests, REQUEST_SCHEMA
            )
        )
        cogrouped = pass_chunks.groupBy("chunk").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(
            score_from_responses, f"doc_id {id_type}, {_PARTIAL_SCHEMA}"
        )

    packed = limit_arrow_batch_size(texts).mapInArrow(
        pack_chunks, f"ids array<{id_type}>, texts array<string>"
    )
    indexed = packed.withColumn("chunk", F.monotonically_increasing_id())
    with workspace(texts.sparkSession) as stage_temp:
        partitioned = stage_temp(
            indexed.withColumn("pass", F.pmod(F.hash("chunk"), F.lit(num_passes))),
            "pass",
        )
        return union_all(
            [
                _checkpoint_scores(
                    score_pass(partitioned.filter(F.col("pass") == i)), i
                )
                for i in range(num_passes)
            ]
        )
