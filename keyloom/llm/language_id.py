"""Label the language of every word with a linear-chain conditional random field.

A word's features are its prefixes, suffixes and character n-grams, the word itself, and its class in a
lexicon; all are hashed. Learned transition scores link neighbouring words, so a short or ambiguous word
takes the language of its context, while a real language switch starts a new segment.

Corpora have only one label per document. Training therefore splices passages of labelled documents into
code-switched sequences, in which the label of each word is known.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    lookup_sorted,
    get_parent_indices,
    expand_ranges,
    run_bounds,
    scale_to_range,
    segment_sum,
    to_list_array,
    unique_index_and_inverse,
)
from keyloom.llm.crf import forward_backward
from keyloom.llm.frames import WIDE_CHUNK_BYTES, chunks, with_computed_columns
from keyloom.llm.training import hash_to_unit_interval, sample_texts
from keyloom.llm.words import Words, code_points, split_words

UNDETERMINED = "und"

_NUM_FEATURES = 1 << 18
_AFFIX_LENGTHS = (2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)
# Minimum count for a word to enter the lexicon, and minimum share of its occurrences to assign it to one language.
_LEXICON_COUNT, _LEXICON_SHARE = 3, 0.8
_SEQUENCES = 96
_SEQUENCE_WORDS = 16
_LEARNING_RATE = 0.1
_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<first_word: long, n_words: long, lang: string>>"


class LanguageTagger(NamedTuple):
    """A trained CRF. `lexicon` holds sorted word hashes and their classes; `weights` has one column per language."""

    languages: list[str]
    lexicon: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_tagger(
    docs: DataFrame,
    documents_per_language: int = 500,
    max_languages: int = 100,
    max_bytes: int = 6 << 20,
    steps: int = 400,
) -> LanguageTagger:
    """Train a tagger on (doc_id, text, lang) rows, sampled deterministically by the hash of `doc_id`.

    The sample has about `documents_per_language` whole texts for each of the `max_languages` most frequent
    languages, and at most `max_bytes` in total. Rows with a null id or language are dropped, and duplicate
    rows count once. If the sample has no words, the returned tagger has no languages.
    """
    labelled_df = docs.select("doc_id", "lang").dropna()
    lang_counts_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("doc_id").alias("size")
    )
    eligible_df = labelled_df.join(
        F.broadcast(
            lang_counts_df.orderBy(F.desc("size"), "lang").limit(max_languages)
        ),
        "lang",
    )
    sampled_df = eligible_df.filter(
        hash_to_unit_interval("doc_id") * F.col("size") < documents_per_language
    ).distinct()
    train_ids_df = sampled_df.orderBy(hash_to_unit_interval("doc_id"), "lang").limit(
        2 * documents_per_language * max_languages
    )
    texts, labels = sample_texts(
        docs,
        train_ids_df.withColumn("label", F.col("lang").cast("string")),
        ["lang"],
        max_bytes,
    )

    words = split_words(texts)
    unique_idx, vocab_ids = unique_index_and_inverse(words.hashes())
    vocab = words.strings(unique_idx)
    letter_chunks = [_Letters(vocab[chunk]) for chunk in chunks(vocab)] or [
        _Letters(vocab)
    ]
    vocab_hashes = np.concatenate([chunk.whole for chunk in letter_chunks])
    word_has_letter = vocab_hashes[vocab_ids] != 0
    if not word_has_letter.any():
        return LanguageTagger(
            [],
            (vocab_hashes[:0], vocab_hashes[:0]),
            np.zeros((_NUM_FEATURES, 0)),
            np.zeros((0, 0)),
        )

    label_names, text_label_ids = np.unique(
        labels.to_numpy(zero_copy_only=False), return_inverse=True
    )
    used_label_ids, lang_ids = np.unique(
        text_label_ids[words.owners()[word_has_letter]], return_inverse=True
    )
    vocab_ids = vocab_ids[word_has_letter]
    lexicon = _build_lexicon(vocab_hashes[vocab_ids], lang_ids, len(used_label_ids))
    feature_ids, bounds = zip(*(chunk.features(lexicon) for chunk in letter_chunks))
    features = np.concatenate(feature_ids), lengths_to_bounds(
        np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
    )
    return LanguageTagger(
        label_names[used_label_ids].tolist(),
        lexicon,
        *_train(*features, vocab_ids, lang_ids, steps)
    )


def tag_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `lang_pred`, `score` and `segments` columns, using only each row's `text`.

    `lang_pred` is the language with the highest expected share of the words that contain a letter, and
    `score` is that share; ties are broken alphabetically. `segments` are the runs of consecutive words
    with the same most likely language. A text that is null or has no letters gets `und`, a score of 0 and no
    segments, as does every text if the tagger has no languages.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def tag_texts(texts):
        model = LanguageTagger(*broadcast_tagger.value)
        words = split_words(texts)
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        emissions, word_has_letter = _compute_emissions(words, model)
        marginals = forward_backward(
            emissions, model.transitions, words.bounds
        ).marginals()

        expected_counts = segment_sum(
            marginals * word_has_letter[:, None], words.bounds
        ).astype(float)
        text_has_letter = expected_counts.any(axis=1)
        label_names = pa.array([*model.languages, UNDETERMINED])
        predictions = label_names.take(
            np.where(
                text_has_letter, expected_counts.argmax(axis=1), len(model.languages)
            )
        )
        scores = expected_counts.max(axis=1) / np.where(
            text_has_letter, expected_counts.sum(axis=1), 1
        )
        return (
            predictions,
            scores,
            _build_segments(
                words, marginals.argmax(axis=1), label_names, text_has_letter
            ),
        )

    return with_computed_columns(
        docs,
        tag_texts,
        _RESULT_SCHEMA,
        max_bytes=4 * WIDE_CHUNK_BYTES // max(4, len(tagger.languages)),
    )


class _Letters:
    """The lowercased letters of a batch of words. `whole` is the hash of each word's letters, or 0 if it has none."""

    def __init__(self, words: pa.Array):
        chars, bounds = code_points(pc.utf8_lower(words))
        is_letter = np.strings.isalpha(chars.view("<U1"))
        self.lengths = segment_sum(is_letter, bounds)
        self.bounds = lengths_to_bounds(self.lengths)
        self.letters = chars[is_letter].astype(np.uint64)
        self.places = expand_ranges(np.zeros(len(words), np.int64), self.lengths)
        self.whole = segment_sum(combine_hashes(self.letters, self.places), self.bounds)

    def features(
        self, lexicon: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat hashed feature ids and their bounds per word. A word without letters has no features."""
        word_idx = get_parent_indices(self.bounds)
        is_first = self.places == 0
        remaining = self.lengths[word_idx] - self.places
        ngrams = {1: self.letters}
        for length in range(2, max(_AFFIX_LENGTHS) + 1):
            ngrams[length] = combine_hashes(
                ngrams[length - 1], np.roll(self.letters, 1 - length)
            )
        # Each feature template has a value per letter position and a mask of the positions where it applies.
        templates = [
            *((ngrams[length], remaining >= length) for length in _NGRAM_LENGTHS),
            *(
                (ngrams[length], is_first & (remaining >= length))
                for length in _AFFIX_LENGTHS
            ),
            *((ngrams[length], remaining == length) for length in _AFFIX_LENGTHS),
            (self.whole[word_idx], is_first),
            (lookup_sorted(*lexicon, self.whole)[word_idx], is_first),
        ]
        bounds = lengths_to_bounds(sum(mask for _, mask in templates))
        feature_ids = np.empty(bounds[-1], np.int32)
        write_offsets = bounds[:-1].copy()
        for template_id, (values, mask) in enumerate(templates):
            feature_ids[write_offsets[mask]] = scale_to_range(
                combine_hashes(values[mask], template_id), _NUM_FEATURES
            )
            write_offsets += mask
        return feature_ids, bounds[self.bounds]


def _build_lexicon(
    word_hashes: np.ndarray, lang_ids: np.ndarray, num_langs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and classes of frequent words: 2 + language id if one language dominates, otherwise 1."""
    keys, word_ids = np.unique(word_hashes, return_inverse=True)
    pairs, pair_counts = np.unique(word_ids * num_langs + lang_ids, return_counts=True)
    word_counts = np.bincount(word_ids)
    classes = np.ones(len(keys), np.uint64)
    dominant_pairs = pairs[
        pair_counts >= _LEXICON_SHARE * word_counts[pairs // num_langs]
    ]
    classes[dominant_pairs // num_langs] = 2 + dominant_pairs % num_langs
    return keys[word_counts >= _LEXICON_COUNT], classes[word_counts >= _LEXICON_COUNT]


def _train(
    feature_ids: np.ndarray,
    bounds: np.ndarray,
    vocab_ids: np.ndarray,
    lang_ids: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the conditional likelihood of spliced sequences with AdaGrad, and return (weights, transitions)."""
    rng = np.random.default_rng(0)
    lang_order = np.argsort(lang_ids, kind="stable")
    lang_bounds = lengths_to_bounds(np.bincount(lang_ids))
    num_langs = len(lang_bounds) - 1
    weights = np.zeros((_NUM_FEATURES, num_langs), np.float32)
    transitions = np.zeros((num_langs, num_langs), np.float32)
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    positions = np.arange(_SEQUENCE_WORDS)

    def sample_passages():
        sampled_langs = rng.integers(num_langs, size=(_SEQUENCES, 1))
        word_counts = lang_bounds[sampled_langs + 1] - lang_bounds[sampled_langs]
        return lang_order[
            lang_bounds[sampled_langs]
            + (rng.integers(word_counts) + positions) % word_counts
        ]

    for _ in range(steps):
        # About half of the switch points fall past the end of the sequence, leaving it monolingual.
        switch_points = rng.integers(1, 2 * _SEQUENCE_WORDS, size=(_SEQUENCES, 1))
        batch_idx = np.where(
            positions < switch_points, sample_passages(), sample_passages()
        )
        labels = lang_ids[batch_idx]
        batch_vocab_ids = vocab_ids[batch_idx.ravel()]
        feature_counts = bounds[batch_vocab_ids + 1] - bounds[batch_vocab_ids]
        active_ids, inverse = np.unique(
            feature_ids[expand_ranges(bounds[batch_vocab_ids], feature_counts)],
            return_inverse=True,
        )

        emissions = segment_sum(
            weights[active_ids][inverse], lengths_to_bounds(feature_counts)
        )
        posterior = forward_backward(
            emissions, transitions, _SEQUENCE_WORDS * np.arange(_SEQUENCES + 1)
        )
        residuals = np.eye(num_langs)[labels.ravel()] - posterior.marginals()
        gradient = np.column_stack(
            [
                np.bincount(inverse, np.repeat(column, feature_counts))
                for column in residuals.T
            ]
        )
        weight_grad_sq_sum[active_ids] += gradient**2
        weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq_sum[active_ids])
        )

        transition_counts = np.bincount(
            (labels[:, :-1] * num_langs + labels[:, 1:]).ravel(), minlength=num_langs**2
        )
        gradient = (
            transition_counts.reshape(transitions.shape) - posterior.expected_moves()
        )
        transition_grad_sq_sum += gradient**2
        transitions += 5 * _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq_sum)
    return weights, transitions


def _compute_emissions(
    words: Words, model: LanguageTagger
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score per language and whether it contains a letter. Duplicate words are scored once."""
    unique_idx, vocab_ids = unique_index_and_inverse(words.hashes())
    vocab = words.strings(unique_idx)
    scores = np.empty((len(unique_idx), len(model.languages)), np.float32)
    has_letter = np.empty(len(unique_idx), bool)
    for chunk in chunks(vocab):
        feature_ids, bounds = _Letters(vocab[chunk]).features(model.lexicon)
        scores[chunk], has_letter[chunk] = (
            segment_sum(model.weights.take(feature_ids, axis=0), bounds),
            np.diff(bounds) > 0,
        )
    return scores.take(vocab_ids, axis=0), has_letter[vocab_ids]


def _build_segments(
    words: Words, labels: np.ndarray, label_names: pa.Array, text_has_letter: np.ndarray
) -> pa.ListArray:
    text_indices = words.owners()
    segment_bounds = run_bounds(text_indices * len(label_names) + labels)
    keep_mask = text_has_letter[text_indices[segment_bounds[:-1]]]
    starts = segment_bounds[:-1][keep_mask]
    lengths = np.diff(segment_bounds)[keep_mask]
    fields = {
        "first_word": words.places()[starts],
        "n_words": lengths,
        "lang": label_names.take(labels[starts]),
    }
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        np.searchsorted(starts, words.bounds),
    )
