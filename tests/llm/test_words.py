import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.arrays import window_hashes
from keyloom.llm.frames import CHUNK_ROWS, chunks
from keyloom.llm.training import fit_isotonic, fit_platt, sigmoid
from keyloom.llm.words import code_points, split_words
from tests.llm.support import words_of

hypothesis_settings = settings(deadline=None, database=None)
short_texts = st.text("ab é😀\t\n\v\x00\u00a0", max_size=40)


@hypothesis_settings
@given(
    st.lists(short_texts, max_size=6), st.sampled_from([pa.string(), pa.large_string()])
)
def test_words_and_hashes_match_regex_tokenization(texts, string_type):
    column = pa.array(["sliced off", *texts], string_type)[1:]
    words = split_words(column)
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert code_points(column)[0].tolist() == [
        ord(character) for character in "".join(texts)
    ]


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
def test_window_hashes_are_equal_iff_windows_are_equal(letters, width):
    windows = [tuple(letters[start : start + width]) for start in range(len(letters))]
    hashes = window_hashes(split_words(pa.array([" ".join(letters)])).hashes(), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = pa.array(["x" * 4, "x" * 6, "x" * 50, *[""] * (CHUNK_ROWS + 1)])
    assert [chunk.stop - chunk.start for chunk in chunks(texts, 10)] == [
        2,
        1,
        CHUNK_ROWS,
        1,
    ]


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    fitted_params = fit_platt(
        margins, (rng.random(20_000) < sigmoid(0.5 * margins - 1)).astype(float)
    )
    assert np.allclose(fitted_params, (0.5, -1), atol=0.06)


def test_isotonic_regression_pools_adjacent_violators():
    calibrator = fit_isotonic(
        np.arange(4.0), np.array([0, 3, 1, 2]), np.array([2, 4, 4, 2])
    )
    assert calibrator(np.array([-1, 1, 2, 2.5, 9])).tolist() == [0, 0.5, 0.5, 0.75, 1]
