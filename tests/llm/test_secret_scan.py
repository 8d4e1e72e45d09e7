"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import string

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, make_docs_df
from tests.support import rows
from tillwise.llm.queries import secret_spans
from tillwise.llm.secret_scan import find_secrets, peak_entropy

RANDOM_BASE64 = "q7Zr2LxP9vKd4TbW8mYc1HsN6gJf"


def scan_spans(spark, texts, **options):
    result_rows = rows(
        find_secrets(make_docs_df(spark, enumerate(texts)), **options),
        "doc_id",
        "secrets",
    )
    return [list(map(tuple, spans)) for _, spans in result_rows]


def test_pattern_spans_match_python_regex_code_point_offsets(spark):
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", " : ", "'"]
    fragments += ["AKIA", "ABCDEFG", "0a1b2c3d", "x.y", "🙂", "\n"]
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(fragments, [2, 1, 1, 1, 4, 1, 1, 2, 4, 6, 1, 1, 1], k=40))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret :abcdefghijklmnop",
        "é 0a1b2c3d4e5f6a7b" * 20_000,
    ]
    pattern_spans = [
        [span for span in spans if not span[0].startswith("entropy")]
        for spans in scan_spans(spark, texts)
    ]
    assert pattern_spans == list(map(brute_force.shaped_secrets, texts))
    assert {kind for spans in pattern_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(6)
    alphabet = "0123456789abcdef"
    candidates = [
        "".join(rng.choices(alphabet[: rng.randint(1, 16)], k=rng.randint(8, 60)))
        for _ in range(100)
    ]
    result_df = make_docs_df(spark, enumerate(candidates)).select(
        "doc_id", peak_entropy(col("text"), alphabet, 8)
    )
    expected = [
        brute_force.max_window_entropy(candidate, 8) for candidate in candidates
    ]
    assert [entropy for _, entropy in rows(result_df)] == pytest.approx(
        expected, abs=1e-8
    )


def test_candidate_shorter_than_window_is_scored_as_single_window(spark):
    candidates = ["a", "abab", "0123abc", "00000001"]
    result_df = make_docs_df(spark, enumerate(candidates)).select(
        "doc_id", peak_entropy(col("text"), "0123abc", 8)
    )
    expected = [
        brute_force.max_window_entropy(candidate, len(candidate))
        for candidate in candidates
    ]
    assert [entropy for _, entropy in rows(result_df)] == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_short_random_keys_and_ignores_repetitive_strings(spark):
    rng = random.Random(7)
    letter_sets = [
        "abcdef",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters,
    ]
    key_formats = [
        (string.digits + letters, length)
        for letters in letter_sets
        for length in (20, 22, 23, 24, 32)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats
        for _ in range(200)
    ]
    false_negatives = scan_spans(spark, keys, allow_list=()).count([])
    assert false_negatives <= 0.002 * len(keys)
    assert not any(scan_spans(spark, ["xy12" * 5, "Xy1" * 7, "test1test2test3test4t"]))


def test_applies_entropy_threshold_per_charset_and_detects_padded_secrets(spark):
    texts = [f"é {RANDOM_BASE64}.", "key_9F3A7C1E5B08D2649AC7", "K7QX2MZ9RT4WB6NH3JD8"]
    texts += ["a" * 90 + RANDOM_BASE64, "ab12" * 9]
    assert scan_spans(spark, texts) == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 24), ("entropy_hex", 4, 24)],
        [("entropy_upper", 0, 20)],
        [("hex", 0, 90), ("entropy_base64", 0, 118)],
        [("hex", 0, 36)],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    texts = [
        f"{RANDOM_BASE64}EXAMPLE",
        f"sha256-{RANDOM_BASE64}",
        "TheQuickBrownFoxJumpsOverLazyDogs",
    ]
    assert scan_spans(spark, [*texts, f"token = {texts[0]}"]) == [
        [],
        [],
        [],
        [("assign", 8, 43)],
    ]
    assert all(scan_spans(spark, texts, allow_list=()))


def test_preserves_input_rows(spark):
    docs_df = make_docs_df(spark, [(None, None), (1, "a"), (1, "a")])
    assert rows(find_secrets(docs_df)) == [(*row, []) for row in rows(docs_df)]
    assert rows(find_secrets(make_docs_df(spark, []))) == []


def test_allow_list_ignores_identifiers_and_paths_with_minimal_recall_loss(spark):
    names = [
        "convertUtf8StringToBase64Buffer",
        "src/main/java/org/project/api/v2/handlers",
        "MAX_UINT32_BLOCK_VALUE",
    ]
    names += [
        "build-linux-x86_64-release-20240101",
        "parseISO8601TimestampWithZone",
        "load_float32_weights_by_index",
    ]
    assert not any(scan_spans(spark, names)) and all(
        scan_spans(spark, names, allow_list=())
    )
    rng = random.Random(8)
    letter_sets = [
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters + "_-",
    ]
    key_formats = [
        (prefix, string.digits + letters)
        for prefix in ("7", "live_key_7")
        for letters in letter_sets
    ]
    keys = [
        prefix + "".join(rng.choices(alphabet, k=31))
        for prefix, alphabet in key_formats
        for _ in range(500)
    ]
    assert scan_spans(spark, keys).count([]) <= 0.005 * len(keys)


def test_very_long_candidate_is_evaluated_in_full(spark):
    candidate = "Word_" * 20_000 + RANDOM_BASE64
    assert scan_spans(spark, [candidate, "Word_" * 20_000 + "1"]) == [
        [("entropy_base64", 0, len(candidate))],
        [],
    ]


def test_secret_spans_reports_full_assignment_and_filters_on_value(spark, tmp_path):
    text = "🙂 Token = 'aaaabbbbccccdddd' password=elevenchars"
    make_docs_df(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:27,hex:11:27"
    assert rows(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ]
