"""A naive Bayes classifier that says how far a text belongs to each domain, in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    exp,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
)

from giftgraph.llm.columns import array_sum, bind_once, array_literal, text_or_empty
from giftgraph.llm.sampling import sample_labelled_documents

TOKEN_PATTERN = r"\p{javaLetterOrDigit}+"
N_FEATURES = 4096
MAX_DOMAINS = 256


@dataclass(frozen=True)
class DomainClassifier:
    """For each of the ``domains``, the log probability of each hashed token."""

    domains: tuple[str, ...]
    log_probabilities: list[list[float]]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        sample_per_domain: int = 2000,
    ) -> DomainClassifier:
        """Learn from about ``sample_per_domain`` documents to which ``labels`` gives each ``domain``.

        ``labels`` has ``doc_id`` and ``domain``. Null, unlisted and conflicting labels are ignored, and
        a domain without a labelled token is left out of the classifier.
        """
        if not 0 < len(domains) <= MAX_DOMAINS:
            raise ValueError(f"Name between 1 and {MAX_DOMAINS} domains")
        named = labels.select("doc_id", col("domain").alias("label"))
        sample = sample_labelled_documents(documents, named, domains, sample_per_domain)
        features = sample.select("label", explode(_hash_tokens()).alias("feature"))
        counts = {domain: [1] * N_FEATURES for domain in domains}
        for domain, feature, count in (
            features.groupBy("label", "feature").count().collect()
        ):
            counts[domain][feature] += count
        totals = {domain: sum(counts[domain]) for domain in domains}
        seen = tuple(domain for domain in domains if totals[domain] > N_FEATURES)
        return cls(
            seen,
            [
                [round(log(count / totals[domain]), 4) for count in counts[domain]]
                for domain in seen
            ],
        )

    def membership(self) -> Column:
        """Return a text's ``n_tokens`` and its ``posterior`` over the domains, which is even for no tokens.

        Tokens are runs of letters and digits, lower-cased. They are far from independent, so their
        evidence is scaled to grow with the square root of their number.
        """
        tables = array_literal(self.log_probabilities, "array<array<double>>")

        def classify(features: Column) -> Column:
            scale = sqrt(greatest(size(features), lit(1)))
            scores = transform(
                tables,
                lambda table: array_sum(features, lambda feature: table[feature])
                / scale,
            )
            return struct(
                size(features).cast("long").alias("n_tokens"),
                bind_once(scores, _softmax).alias("posterior"),
            )

        return bind_once(_hash_tokens(), classify)


def _hash_tokens() -> Column:
    tokens = regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: F.hash(token).bitwiseAND(N_FEATURES - 1))


def _softmax(scores: Column) -> Column:
    return bind_once(
        transform(scores, lambda score: exp(score - array_max(scores))),
        lambda odds: bind_once(
            array_sum(odds), lambda total: transform(odds, lambda one: one / total)
        ),
    )
