"""Noisy labeling functions (LFs) for toxic and clean text. Each LF either votes for its class or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.toxicity.terms import TrainingExamples, Terms, match_patterns


@dataclass(frozen=True)
class LabelingFunction:
    """Votes if a text contains any of ``terms`` or matches ``pattern`` (RE2 syntax). ``toxic`` sets the voted class."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    toxic: bool = True


def _make_lexicon_function(
    name: str, terms: str, toxic: bool = True
) -> LabelingFunction:
    return LabelingFunction(name, tuple(terms.split()), toxic=toxic)


# Common abusive and polite expressions in English, French, German and Spanish.
DEFAULT_LABELING_FUNCTIONS = (
    _make_lexicon_function(
        "insults",
        "idiot idiot* moron moron* imbecile cretin dumbass fool jerk loser losers clown freak creep",
    ),
    _make_lexicon_function(
        "contempt",
        "stupid stupid* dumb pathetic worthless useless disgusting repulsive ugly brainless",
    ),
    _make_lexicon_function(
        "dehumanizing",
        "scum scumbag trash garbage filth vermin parasite parasites subhuman",
    ),
    _make_lexicon_function(
        "profanity",
        "fuck fuck* shit shitty bullshit bitch bitch* bastard asshole assholes",
    ),
    _make_lexicon_function(
        "french_abuse",
        "connard connasse salaud salope abruti crétin imbécile ordure merde putain",
    ),
    _make_lexicon_function(
        "german_abuse",
        "arschloch dummkopf trottel vollidiot abschaum miststück scheiße wichser",
    ),
    _make_lexicon_function(
        "spanish_abuse",
        "idiota imbécil estúpido gilipollas pendejo cabrón escoria mierda",
    ),
    LabelingFunction(
        "threats",
        pattern=r"(?i)kill yourself|go to hell|hope you die|(will|gonna) (kill|hurt|destroy) you",
    ),
    LabelingFunction(
        "hostility",
        pattern=r"(?i)shut up|i hate you|you suck|nobody (likes|wants) you|you('re| are) (such )?an? ",
    ),
    LabelingFunction(
        "masked_profanity",
        pattern=r"(?i)f[*#@]+ck|f\*\*+k|sh[*!1]t |b[*!1]tch|a[$*]{2}hole|[1!]d[1!i][0o]t",
    ),
    LabelingFunction("shouting", pattern=r"([A-Z]{3,}[!,.]* ){4}"),
    LabelingFunction("exclamations", pattern=r"[!?]{3}"),
    _make_lexicon_function(
        "courtesy",
        "please thanks thank sincerely regards merci danke bitte gracias",
        toxic=False,
    ),
    _make_lexicon_function(
        "formality",
        "copyright license licence abstract references appendix",
        toxic=False,
    ),
)


def filter_toxic_functions(lfs: Sequence[LabelingFunction]) -> list[LabelingFunction]:
    return [lf for lf in lfs if lf.toxic]


def get_vocabulary(lfs: Sequence[LabelingFunction]) -> list[str]:
    return sorted({term for lf in lfs for term in lf.terms})


def get_patterns(lfs: Sequence[LabelingFunction]) -> list[str]:
    return [lf.pattern for lf in lfs if lf.pattern]


def compute_votes(
    lfs: Sequence[LabelingFunction],
    vocabulary: Sequence[str],
    term_presence: np.ndarray,
    pattern_matches: np.ndarray,
) -> np.ndarray:
    """Build the vote matrix from each text's ``vocabulary`` terms and its matches against the LFs' patterns."""
    term_to_index = {term: i for i, term in enumerate(vocabulary)}
    votes = np.zeros((len(term_presence), len(lfs)), bool)
    for i, lf in enumerate(lfs):
        votes[:, i] = term_presence[:, [term_to_index[term] for term in lf.terms]].any(
            axis=1
        )
    votes[:, [i for i, lf in enumerate(lfs) if lf.pattern]] |= pattern_matches
    return votes


def apply_labeling_functions(
    lfs: Sequence[LabelingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per LF."""
    vocabulary = get_vocabulary(lfs)
    pattern_matches = match_patterns(texts, get_patterns(lfs))
    return compute_votes(
        lfs, vocabulary, Terms(texts).presence(vocabulary), pattern_matches
    )


def induce_lexicons(
    examples: TrainingExamples,
    seed_terms: Sequence[str],
    precisions: Sequence[float] = (0.98, 0.9, 0.75),
) -> list[LabelingFunction]:
    """Induce one lexicon LF per target precision, from strict to lenient, to cover the toxic examples.

    Returns an empty list unless there are examples of both classes.
    """
    if not (examples.toxic.any() and examples.clean.any()):
        return []
    lexicons = []
    for precision in precisions:
        precision_margin = examples.toxic - precision * (
            examples.toxic + examples.clean
        )
        selected = _extend_by_greedy_cover(
            examples,
            precision_margin,
            _select_significant_terms(examples, precision_margin, seed_terms),
        )
        lexicons.append(
            LabelingFunction(
                f"induced_{precision:.0%}",
                tuple(examples.vocabulary[term] for term in selected),
            )
        )
    return lexicons


def _select_significant_terms(
    examples: TrainingExamples, precision_margin: np.ndarray, seed_terms: Sequence[str]
) -> list[int]:
    """Select terms that meet the target precision and are seed terms or occur in more toxic texts than chance explains.

    The count excludes the largest overlap with any single selected term. This rejects words that merely co-occur with
    an abusive term across many near-duplicates of one text.
    """
    num_texts = examples.toxic.sum() + examples.clean.sum()
    significance_threshold = np.log(num_texts) / np.log(
        num_texts / examples.toxic.sum()
    )
    rows_by_term = [np.flatnonzero(presence) for presence in examples.present.T]
    candidates = [
        term
        for term, rows in enumerate(rows_by_term)
        if precision_margin[rows].sum() >= 0
    ]
    selected = [term for term in candidates if examples.vocabulary[term] in seed_terms]
    for term in sorted(
        candidates, key=lambda term: -precision_margin[rows_by_term[term]].sum()
    ):
        toxic_counts = examples.toxic[rows_by_term[term]]
        if (
            toxic_counts.sum()
            - (toxic_counts @ examples.present[rows_by_term[term]][:, selected]).max(
                initial=0
            )
            > significance_threshold
        ):
            selected.append(term)
    return selected


def _extend_by_greedy_cover(
    examples: TrainingExamples,
    precision_margin: np.ndarray,
    selected: list[int],
    min_support: int = 3,
) -> list[int]:
    """Extend ``selected`` by greedy set cover, with terms that match at least ``min_support`` uncovered toxic texts."""
    rows, terms = np.nonzero(
        examples.present & ~examples.present[:, selected].any(axis=1, keepdims=True)
    )
    while len(rows):
        gain = np.where(
            np.bincount(terms, examples.toxic[rows]) >= min_support,
            np.bincount(terms, precision_margin[rows]),
            0,
        )
        if gain.max() <= 0:
            break
        selected = [*selected, gain.argmax()]
        uncovered = ~examples.present[rows, gain.argmax()]
        rows, terms = rows[uncovered], terms[uncovered]
    return selected
