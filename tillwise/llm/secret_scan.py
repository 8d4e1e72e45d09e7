"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single column expression, so it needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    concat,
    flatten,
    least,
    lit,
    log2,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.llm.corpus import bind_once, sanitize_text


class SecretPattern(NamedTuple):
    """A regex rule for one kind of secret. ``group`` captures the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy rule for runs of ``characters``.

    A run is flagged if any ``window`` consecutive characters reach the entropy threshold for a random key over an
    alphabet of size ``symbols``. Shorter runs are evaluated as a single window. ``entropy_limit`` gives the threshold
    for each length.
    """

    kind: str
    characters: str
    window: int
    symbols: int

    @property
    def alphabet(self) -> str:
        return "".join(re.findall(self.characters, string.printable))


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

MIN_RUN_LENGTH = 20
# Maximum fraction of uniformly random keys allowed to fall below an entropy threshold.
FALSE_NEGATIVE_RATE = 0.001

# Ordered from narrowest to widest; the last is a superset of the others. Keys may use only a subset of a class, such as
# single-case hex or no punctuation.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[a-f0-9A-F]", 20, 16),
    CharacterClass("entropy_upper", "[A-Z0-9]", 20, 36),
    CharacterClass("entropy_lower", "[a-z0-9]", 24, 36),
    CharacterClass("entropy_base64", r"[\w+/-]", 24, 62),
)

# Matches identifiers and paths: words and at most three short numbers, delimited by case changes or separators. Five
# consecutive consonants are not treated as a word.
_WORD_IDENTIFIER_PATTERN = (
    r"^(?=.*(?:[_/-]|[a-z]\d*[A-Z]))(?!(?:\D*+\d++){4})(?!.*(?:[b-df-hj-np-tv-xz]{5}|[B-DF-HJ-NP-TV-XZ]{6}))"
    r"(?:[_/-]|\d{1,8}+(?!\d)|[A-Z][a-z]{2,15}+|(?:As|At|By|Id|If|In|Is|Of|On|Or|To)(?![a-z])|V(?=\d)"
    r"|(?<![^_/-])(?:[a-z]{1,15}+|[A-Z]{1,15}(?![a-z]))|[A-Z]{2,5}(?=[A-Z][a-z]{3}|\d{2})"
    r"|(?<=\d)[a-z]{1,3}(?![^_/-]))++$"
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^\D*$",  # words, identifiers and paths
    _WORD_IDENTIFIER_PATTERN,  # identifiers and paths containing digits
    r"^[^A-Za-z]*$",  # numbers and dates
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # sequential characters and keyboard rows
    r"^sha(1|256|384|512)-",  # Subresource Integrity hashes
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",  # base64-encoded PNG, JPEG and GIF images
)


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column to ``docs``: an array of ``(kind, start, end)`` spans ordered by start and then kind.

    Offsets are zero-based code points, and ``end`` is exclusive. Each rule in ``SECRET_PATTERNS`` yields its leftmost
    non-overlapping matches. Long contiguous strings are also candidates for the entropy test, unless they contain a
    match for an ``allow_list`` pattern. Each run within a candidate is tested using the narrowest character class that
    contains it. The allow-list never suppresses a ``SECRET_PATTERNS`` match, and spans of different kinds may overlap.
    An assignment's span covers only the value, or starts at the key name if ``whole_matches`` is set.

    Null and empty texts have no secrets. Rows are scanned independently, so ids and duplicate rows have no effect, and
    empty input produces empty output. Texts are never truncated. An existing ``secrets`` column is overwritten.
    """

    def find_spans(text: Column) -> Column:
        pattern_spans = (
            _find_pattern_spans(text, rule, whole_matches) for rule in SECRET_PATTERNS
        )
        return concat(*pattern_spans, _find_entropy_spans(text, allow_list))

    sorted_spans = sort_array(bind_once(sanitize_text(text_col), find_spans))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", spans)


@cache
def entropy_limit(symbols: int, length: int) -> float:
    """Return the entropy threshold, in bits per character, for random strings of ``length`` over ``symbols`` symbols.

    At most ``FALSE_NEGATIVE_RATE`` of those strings fall below the threshold. Entropy depends only on character
    frequencies, so the distribution is computed exactly by counting the strings with each set of frequencies.
    """
    histogram = Counter()
    for counts in _integer_partitions(length, length):
        permutations = math.factorial(length) // math.prod(map(math.factorial, counts))
        symbol_choices = math.perm(symbols, len(counts)) // math.prod(
            map(math.factorial, Counter(counts).values())
        )
        histogram[
            math.log2(length)
            - sum(count * math.log2(count) for count in counts) / length
        ] += (permutations * symbol_choices)
    entropies = sorted(histogram)
    cdf = accumulate(histogram[bits] / symbols**length for bits in entropies)
    # Subtract a small tolerance for the rounding error in ``peak_entropy``.
    return (
        next(
            bits
            for bits, probability in zip(entropies, cdf)
            if probability > FALSE_NEGATIVE_RATE
        )
        - 1e-8
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``window`` characters.

    A shorter run is treated as a single window. The entropy is ``log2(window) - mass / window``, where ``mass`` is the
    sum of ``c * log2(c)`` over the character counts. Each step changes two counts, so only two terms need updating.
    The terms are fixed-point to avoid accumulating floating-point error.
    """
    scale = 2**32
    width = least(F.length(run), lit(window))
    terms = [
        round(count * math.log2(max(count, 1)) * scale) for count in range(window + 1)
    ]
    deltas = array(
        *(lit(after - before).cast("long") for before, after in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def find_min_mass(symbols: Column) -> Column:
        def update_state(acc: Column, step: Column) -> Column:
            counts = acc["counts"]
            entering = step["entering"]
            leaving = step["leaving"]
            decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0)
            mass = acc["mass"] + when(
                entering != leaving, deltas[counts[entering]] - decrement
            ).otherwise(0)
            new_counts = transform(
                counts,
                lambda n, i: n
                + (i == entering).cast("int")
                - (i == leaving).cast("int"),
            )
            return make_state(
                new_counts, mass, least(acc["least"], when(step["full"], mass))
            )

        def make_step(symbol: Column, i: Column) -> Column:
            leaving = when(i >= window, symbols[i - window]).otherwise(-1)
            is_full = (i >= window - 1) | (i == size(symbols) - 1)
            return struct(
                symbol.alias("entering"),
                leaving.alias("leaving"),
                is_full.alias("full"),
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("long"),
            lit(terms[-1]).cast("long"),
        )
        return aggregate(transform(symbols, make_step), initial_state, update_state)[
            "least"
        ]

    min_mass = bind_once(
        transform(
            split(run, ""), lambda character: position(character, lit(alphabet)) - 1
        ),
        find_min_mass,
    )
    return log2(width) - min_mass / (scale * width)


def _integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into parts no larger than ``max_part``, with the parts in descending order."""
    if not total:
        yield ()
    for first in range(1, min(total, max_part) + 1):
        yield from (
            (first, *rest) for rest in _integer_partitions(total - first, first)
        )


def _find_pattern_spans(
    text: Column, rule: SecretPattern, whole_matches: bool
) -> Column:
    matches = _extract_matches(text, rule.pattern, rule.group, whole_matches)
    valid_matches = F.filter(
        matches, lambda match: F.length(match["value"]) >= rule.min_length
    )
    return _to_spans(valid_matches, rule, lit(0))


def _find_entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    candidates = _extract_matches(
        text, f"{CHARACTER_CLASSES[-1].characters}{{{MIN_RUN_LENGTH},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(allow_pattern)
        )

    def scan_candidate(candidate: Column) -> Column:
        return concat(
            *(
                _find_high_entropy_runs(candidate, char_class)
                for char_class in CHARACTER_CLASSES
            )
        )

    return flatten(transform(candidates, scan_candidate))


def _find_high_entropy_runs(candidate: Column, char_class: CharacterClass) -> Column:
    thresholds = array(
        *(
            lit(entropy_limit(char_class.symbols, width))
            for width in range(MIN_RUN_LENGTH, char_class.window + 1)
        )
    )

    def is_high_entropy(run: Column) -> Column:
        width = least(F.length(run["value"]), lit(char_class.window))
        condition = (
            peak_entropy(run["value"], char_class.alphabet, char_class.window)
            >= thresholds[width - MIN_RUN_LENGTH]
        )
        for narrower_class in CHARACTER_CLASSES[: CHARACTER_CLASSES.index(char_class)]:
            condition = (
                ~run["value"].rlike(f"^{narrower_class.characters}*$") & condition
            )
        return condition

    runs = _extract_matches(
        candidate["value"], f"{char_class.characters}{{{MIN_RUN_LENGTH},}}"
    )
    return _to_spans(F.filter(runs, is_high_entropy), char_class, candidate["start"])


def _to_spans(
    matches: Column, rule: SecretPattern | CharacterClass, offset: Column
) -> Column:
    """Convert matches to span structs that sort by start and then by rule order."""
    rule_order = lit((*SECRET_PATTERNS, *CHARACTER_CLASSES).index(rule)).alias("order")

    def to_span(match: Column) -> Column:
        start, end = ((match[name] + offset).alias(name) for name in ("start", "end"))
        return struct(start, rule_order, end, lit(rule.kind).alias("kind"))

    return transform(matches, to_span)


def _extract_matches(
    text: Column, pattern: str, group: int = 0, whole_matches: bool = False
) -> Column:
    """Return ``(value, start, end)`` of ``group`` for each match. With ``whole_matches``, ``start`` is the match start.

    Offsets are prefix sums of the lengths of the matches and the gaps before them.
    """

    def to_match_struct(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def extend_to_match_start(match: Column, full_match: Column) -> Column:
        return match.withField("start", match["end"] - F.length(full_match))

    def add_offsets(full_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(full_matches))
        ends = _prefix_sums(
            zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            regexp_extract_all(text, lit(pattern), group) if group else full_matches
        )
        matches = zip_with(values, ends, to_match_struct)
        matches = (
            zip_with(matches, full_matches, extend_to_match_start)
            if group and whole_matches
            else matches
        )
        return when(size(full_matches) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty array using a Hillis-Steele scan. Appending each sum would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, i: total + when(i >= stride, sums[i - stride]).otherwise(0),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), ceil(log2(size(initial)))), initial, scan_step
        )

    return bind_once(values, scan)
