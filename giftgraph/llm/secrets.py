"""Secret detection using known key formats and a model that separates random tokens from identifiers."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
)

from giftgraph.llm.columns import array_sum, bind_once, array_literal, text_or_empty
from giftgraph.llm.spans import Recognizer, sort_spans

LEARNED_KIND = "random"
ALPHABET = ascii_letters + digits + "+/_-"
TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
N_CODES = 128
# Weight of the uniform distribution mixed into each model, so that one rare bigram can't dominate the score.
SMOOTHING_WEIGHT = 0.05

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
RECOGNIZERS = (
    Recognizer(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda value: length(regexp_extract(value, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Recognizer("access", "AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Recognizer("hex", "[0-9a-f]{24,}"),
)
RECOGNIZED_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS)


@dataclass(frozen=True)
class RandomnessModel:
    """Two first-order character Markov chains (random and ordinary), stored as per-transition log ratios."""

    log_ratios: list[float]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Train the model by counting character transitions in ``value`` for each ``is_random`` class.

        Rows with a null in either column are ignored. If either class has no samples, all log ratios are 0.
        """
        tokens = explode(
            regexp_extract_all("value", lit(f"{TOKEN_CHARACTER_PATTERN}+"), 0)
        ).alias("token")
        transitions = (
            samples.filter("is_random IS NOT NULL")
            .select("is_random", tokens)
            .select(
                "is_random", explode(_encode_transitions(col("token"))).alias("step")
            )
        )
        counts = np.zeros((2, N_CODES * N_CODES))
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[int(is_random), transition] = count
        if not counts.any(axis=1).all():
            counts[:] = 0
        ordinary_log_probs, random_log_probs = (
            _compute_log_probabilities(row.reshape(N_CODES, N_CODES)) for row in counts
        )
        return cls((random_log_probs - ordinary_log_probs).round(4).ravel().tolist())

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return an ASCII token's log-likelihood ratio (random string vs. identifier), in nats."""
        log_ratios = array_literal(self.log_ratios, "array<double>")
        return array_sum(
            _encode_transitions(token), lambda transition: log_ratios[transition]
        )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets, sorted by start offset, in a single pass with no shuffle.

    The format-based kinds are ``assign`` (a password, secret, token or API key assigned a value of six or
    more characters; the span includes the name), ``access`` (a cloud access key ID) and ``hex`` (24 or
    more hex digits). The ``random`` kind covers tokens of at least ``min_length`` letters, digits or
    ``+/_-`` whose log-likelihood ratio under ``model`` is at least ``min_log_ratio``. Spans of different
    kinds may overlap.

    Null or empty text has no spans. Rows are processed independently, so duplicates and IDs have no effect.
    """
    model_recognizer = Recognizer(
        LEARNED_KIND,
        f"{TOKEN_CHARACTER_PATTERN}{{{min_length},}}",
        lambda token: model.log_likelihood_ratio(token) >= min_log_ratio,
    )
    spans = concat(
        *(
            recognizer.spans(text_or_empty())
            for recognizer in (*RECOGNIZERS, model_recognizer)
        )
    )
    return documents.withColumn(
        "spans", sort_spans(spans, (*RECOGNIZED_KINDS, LEARNED_KIND))
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition as an integer index, using code 0 as the start state."""
    return bind_once(
        transform(split(token, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            codes, lambda code, i: coalesce(get(codes, i - 1), lit(0)) * N_CODES + code
        ),
    )


def _compute_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = (counts + 1) / (counts.sum(axis=1, keepdims=True) + len(ALPHABET))
    return np.log(
        (1 - SMOOTHING_WEIGHT) * probabilities + SMOOTHING_WEIGHT / len(ALPHABET)
    )
