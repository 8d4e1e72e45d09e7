import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS
from tillwise.llm import arrays
from tillwise.llm.words import Words

deterministic_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab \n\0é", max_size=90), max_size=6
    )
)
def test_tokenization_matches_python_split_without_hash_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_hash_depends_on_every_byte_of_long_words():
    variants = [
        "a" * i + "b" + "a" * (size - i - 1)
        for size in (8, 9, 64, 65, 70)
        for i in range(size)
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_plain_mode_lowercases_and_strips_punctuation():
    words = Words(pa.array(["«Ça», DON’T—stop №5。ok"]), plain=True)
    assert words.strings().to_pylist() == ["ça", "don", "t", "stop", "№5", "ok"]


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 9))
def test_rolling_hashes_and_sliding_min_match_brute_force(values, window_size):
    windows = brute_force.windows(values, window_size)
    values_array = np.array(values, np.uint64)
    hashes = arrays.rolling_hashes(arrays.mix64(values_array), window_size)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert arrays.sliding_extreme(
        np.minimum, values_array, window_size
    ).tolist() == list(map(min, windows))


def test_batches_are_split_by_size_and_groups_span_batches():
    batch = pa.record_batch(
        {"key": [1, 1, 1, 2, 3], "text": ["aaaaaaa", "a", None, "aa", "aa"]}
    )
    sub_batches = list(arrays.split_batches([batch], max_bytes=3))
    assert list(map(len, sub_batches)) == [1, 3, 1]
    assert [
        group["key"].to_pylist() for group in arrays.groups(sub_batches, "key")
    ] == [[1, 1, 1], [2], [3]]
