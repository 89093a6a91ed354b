"""Resampling a corpus to target domain proportions, with soft assignment of documents to domains.

Document i has t_i tokens, posterior probability p_ik for domain k, and sampling rate r_i. The expected
token count of domain k is the sum of r_i t_i p_ik over all documents. The rates are fitted by projected
gradient descent to minimize the squared errors between expected and target counts, each divided by the
domain's size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
    zip_with,
)

from giftgraph.llm.columns import (
    array_sum,
    array_literal,
    document_key,
    hash_to_unit_interval,
    with_struct_fields,
)
from giftgraph.llm.domains import DomainClassifier
from giftgraph.support.scratch import discard, materialize

STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as the sequence of gradient steps that produces them.

    Each step updates a rate by the dot product of the document's posterior and a per-domain vector.
    Replaying the steps yields the rate of any document, which avoids joining a rate table to the texts.

    Attributes:
        target_tokens: Target token count per domain.
        expected_tokens: Expected token count per domain at the fitted rates. Differs from the target
            when the target is infeasible.
    """

    classifier: DomainClassifier
    start_rate: float
    max_rate: float
    steps: list[list[float]]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        total_tokens: int | None = None,
        max_rate: float = 16.0,
        tolerance: float = 1e-4,
        max_steps: int = 200,
    ) -> Mixture:
        """Fit sampling rates in [0, ``max_rate``] that split ``total_tokens`` across domains by ``weights``.

        ``total_tokens`` defaults to the corpus token count. A domain without a weight has a target of 0.
        Weights of domains unknown to the classifier are ignored and the rest are renormalized. If those
        sum to zero, the rates are uniform. Each step runs one aggregation over all document posteriors.
        Fitting stops once no domain's expected token count changes by more than ``tolerance`` of the total.
        """
        if min(weights.values(), default=0) < 0:
            raise ValueError("Weights must not be negative")
        domains = classifier.domains
        state = materialize(
            documents.select(classifier.membership().alias("m")).select("m.*")
        )
        corpus_tokens, domain_sizes = _compute_token_totals(
            state.withColumn("rate", lit(1.0)), len(domains)
        )
        token_budget = corpus_tokens if total_tokens is None else total_tokens
        start_rate = min(
            token_budget / corpus_tokens if corpus_tokens else 1.0, float(max_rate)
        )

        expected = [start_rate * size for size in domain_sizes]
        total_weight = sum(weights.get(domain, 0) for domain in domains)
        targets = (
            [token_budget * weights.get(domain, 0) / total_weight for domain in domains]
            if total_weight
            else expected
        )
        steps = []
        checkpoint_rate = lit(start_rate)
        checkpoint_step = 0
        while len(steps) < max_steps and expected != targets:
            # Dividing by domain size bounds the curvature by 1, so a step size of 1 never overshoots.
            steps.append(
                [
                    (target - current) / max(size, 1)
                    for target, current, size in zip(targets, expected, domain_sizes)
                ]
            )
            rates_df = state.withColumn(
                "rate",
                _apply_gradient_steps(
                    checkpoint_rate, steps[checkpoint_step:], max_rate
                ),
            )
            if len(steps) - checkpoint_step == STEPS_PER_CHECKPOINT:
                rates_df = materialize(rates_df)
                discard(state)
                state = rates_df
                checkpoint_rate = col("rate")
                checkpoint_step = len(steps)
            prev_expected, (_, expected) = expected, _compute_token_totals(
                rates_df, len(domains)
            )
            if all(
                abs(current - prev) <= tolerance * token_budget
                for current, prev in zip(expected, prev_expected)
            ):
                break
        discard(state)
        return cls(
            classifier,
            start_rate,
            max_rate,
            steps,
            dict(zip(domains, targets)),
            dict(zip(domains, expected)),
        )

    def with_rates(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, ``posterior``, the most likely ``domain``, ``rate`` and ``n_copies``.

        ``n_copies`` is the rate stochastically rounded using a hash of the ID, text and ``seed``, so it is
        unbiased and deterministic. Ties resolve to the first domain. A text that is null or has no tokens
        gets a null domain and a rate of 0. Duplicate rows are all kept and get the same result.
        """
        has_tokens = col("n_tokens") > 0
        posterior = col("posterior")
        domains = array_literal(self.classifier.domains, "array<string>")
        top_domain_idx = (array_position(posterior, array_max(posterior)) - 1).cast(
            "int"
        )
        rate = _apply_gradient_steps(lit(self.start_rate), self.steps, self.max_rate)
        return (
            with_struct_fields(documents, self.classifier.membership())
            .withColumn("domain", when(has_tokens, get(domains, top_domain_idx)))
            .withColumn("rate", when(has_tokens, rate).otherwise(0.0))
            .withColumn(
                "n_copies",
                floor(col("rate") + hash_to_unit_interval(document_key(), lit(seed))),
            )
        )

    def draw(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the corpus by repeating each ``with_rates`` row ``n_copies`` times, with a 1-based ``copy`` index."""
        copy_indices = when(col("n_copies") > 0, sequence(lit(1), "n_copies"))
        return self.with_rates(documents, seed).withColumn(
            "copy", explode(copy_indices)
        )


def _apply_gradient_steps(
    rate: Column, steps: list[list[float]], max_rate: float
) -> Column:
    """Apply the gradient steps in order, clipping the rate to [0, ``max_rate``] after each one."""

    def apply_step(current_rate: Column, step: Column) -> Column:
        updated_rate = current_rate + array_sum(
            zip_with("posterior", step, lambda prob, delta: prob * delta)
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    return aggregate(array_literal(steps, "array<array<double>>"), rate, apply_step)


def _compute_token_totals(
    rates_df: DataFrame, n_domains: int
) -> tuple[float, list[float]]:
    """Return the expected token count overall and per domain."""
    tokens = col("rate") * col("n_tokens")
    weighted = rates_df.select(tokens.alias("tokens"), "posterior")
    domain_sums = (
        F.sum(col("tokens") * col("posterior")[domain]) for domain in range(n_domains)
    )
    total, *by_domain = (
        value or 0.0 for value in weighted.agg(F.sum("tokens"), *domain_sums).first()
    )
    return total, by_domain
