"""Resample a corpus to a target domain mixture, using soft domain membership.

1. A naive Bayes classifier is trained on labelled examples. It classifies each passage separately,
   so a document's *membership* is the expected fraction of its tokens in each domain.
2. Each document gets a nonnegative sampling *rate*. Projected gradient descent fits the expected
   tokens per domain, the sum of rate times tokens times membership, to the targets by least squares.
3. Each document is sampled according to its rate, with the fractional part decided by a hash.

A gradient step changes each rate by the dot product of its membership and one small vector. The
rates can therefore be recomputed from the list of step vectors, and each step needs only one
aggregation over a narrow, static table. In this module, a token is a word.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    ceil,
    coalesce,
    col,
    from_json,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from hourlake.llm.frames import (
    sample_labelled_docs,
    make_text_udf,
    uniform,
    with_struct_fields,
)
from hourlake.llm.words import (
    Words,
    lengths_to_offsets,
    make_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    iter_slices,
    make_struct_array,
)
from hourlake.operators.columns import computed_once
from hourlake.session import stored

log = logging.getLogger(__name__)

PASSAGE_WORDS = 32

_NUM_FEATURES = 1 << 17
_PSEUDOCOUNT = 1.0

# Line search multipliers. The unit step alone converges slowly once rates reach a bound.
_STEP_SIZES = (1.0, 2.0, 4.0, 8.0, 16.0, 64.0)


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes domain classifier.

    ``log_odds[d, f]`` is the weight of hashed word feature ``f`` for ``domains[d]``.
    """

    domains: Sequence[str]
    log_priors: np.ndarray
    log_odds: np.ndarray

    def classify(self, text: Column | str) -> Column:
        """Return a text's ``n_tokens`` and ``membership``. Text with no words gets the priors."""
        return_type = "struct<n_tokens: bigint, membership: array<double>>"
        return make_text_udf(self._classify, return_type)(text)

    def _classify(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        passage_counts = -(-words.counts // PASSAGE_WORDS)
        text_idx = lengths_to_parent_indices(passage_counts)
        features = _hash_features(words)
        starts = words.bounds[text_idx] + PASSAGE_WORDS * concat_ranges(
            0, passage_counts
        )
        scores = np.array(
            [np.add.reduceat(odds[features], starts) for odds in self.log_odds]
        )
        scores = scores + self.log_priors[:, None]
        posterior = np.exp(scores - scores.max(axis=0))
        tokens = (
            posterior / posterior.sum(axis=0) * np.diff(starts, append=len(features))
        )
        expected = np.stack(
            [
                np.bincount(text_idx, domain_tokens, len(texts))
                for domain_tokens in tokens
            ],
            axis=1,
        )
        counts = words.counts[:, None]
        membership = np.where(
            counts, expected / np.maximum(counts, 1), np.exp(self.log_priors)
        )
        offsets = lengths_to_offsets(np.full(len(texts), len(self.domains)))
        membership_lists = make_list_array(offsets, membership.ravel())
        return make_struct_array(n_tokens=words.counts, membership=membership_lists)


@dataclass(frozen=True)
class Mixture:
    """Gradient steps from the initial rate ``start``, and the resulting tokens per domain."""

    start: float
    max_rate: float
    steps: tuple[list[float], ...]
    targets: np.ndarray
    expected: np.ndarray

    def rate(self, membership: Column) -> Column:
        """Return the sampling rate for a document with the given membership."""
        steps = from_json(lit(str(list(self.steps))), "array<array<double>>")
        return aggregate(
            steps,
            lit(self.start),
            lambda rate, step: self.moved(rate, membership, step),
        )

    def moved(
        self, rate: Column, membership: Column, step: Column | list[float]
    ) -> Column:
        """Apply one gradient step to ``rate`` and clip the result to ``[0, max_rate]``."""
        delta = sum(
            membership[domain] * step[domain] for domain in range(len(self.targets))
        )
        return least(greatest(rate + delta, lit(0.0)), lit(self.max_rate))


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 20_000,
) -> DomainModel:
    """Train a classifier on up to ``max_examples`` documents in ``labels`` (``doc_id``, ``domain``).

    Labels outside ``domains`` are ignored. A domain without examples gets zero membership. If no
    domain has examples, membership is uniform.
    """
    domains = list(domains)
    domain_idx = array_position(lit(domains), col("domain")) - 1
    valid_labels = labels.select("doc_id", domain_idx.alias("number")).where(
        col("number") >= 0
    )
    num_cells = len(domains) * _NUM_FEATURES

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = Words.folded(batch["text"][chunk])
                domain = np.repeat(batch["label"][chunk].to_numpy(), words.counts)
                np.add.at(
                    cell_counts, domain * _NUM_FEATURES + _hash_features(words), 1
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(cell_counts), "count": cell_counts[cell_counts > 0]}
        )

    sample = sample_labelled_docs(docs, valid_labels, "number", max_examples)
    partial_counts = sample.mapInArrow(count_features, "cell bigint, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(domains), _NUM_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    domain_sizes = counts.sum(axis=1) if counts.any() else np.ones(len(domains))
    priors = domain_sizes / domain_sizes.sum()
    # Smooth each word's counts towards the priors so that unseen words favour no domain.
    scaled_counts = np.divide(
        counts, priors[:, None], out=np.zeros_like(counts), where=counts > 0
    )
    log_odds = np.log(
        (scaled_counts + _PSEUDOCOUNT) / (counts.sum(axis=0) + _PSEUDOCOUNT)
    )
    log_priors = np.log(priors, out=np.full(len(domains), -np.inf), where=priors > 0)
    return DomainModel(domains, log_priors, log_odds.astype(np.float32))


def fit_mixture(
    memberships: DataFrame,
    weights: Sequence[float],
    tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> Mixture:
    """Fit sampling rates for materialized rows of ``n_tokens`` and ``membership``.

    ``weights`` has one entry per domain. ``tokens`` is the total token budget, by default the most
    that the scarcest domain allows at ``max_rate``. The weight of domains with no documents is
    redistributed to the others. Fitting stops when every domain is within ``tolerance`` of its
    target, as a fraction of all tokens, or when the loss stops improving. If the targets can't be
    met, a warning is logged and the closest mixture is returned.
    """
    weights = np.array(weights, float)
    if not (weights >= 0).all() or not weights.any() or max_rate <= 0:
        raise ValueError(
            "weights must not be negative or all zero, and max_rate must be positive"
        )
    shares = [col("membership")[domain] for domain in range(len(weights))]
    n_tokens = col("n_tokens")

    def sum_domain_tokens(df: DataFrame, factors: Sequence[Column]) -> np.ndarray:
        sums = [
            F.sum(factor * n_tokens * share) for factor in factors for share in shares
        ]
        # Round away summation-order differences so that reruns sample the same documents.
        rounded = [float(f"{value or 0:.9g}") for value in df.agg(*sums).first()]
        return np.reshape(rounded, (len(factors), -1))

    overlap = sum_domain_tokens(memberships, shares)
    available_tokens = overlap.sum(axis=0)
    weights *= available_tokens > 0
    if not weights.any():
        return Mixture(0.0, float(max_rate), (), weights, weights)
    weights /= weights.sum()
    if tokens is None:
        tokens = max_rate * min(available_tokens[weights > 0] / weights[weights > 0])
    initial_rate = float(min(tokens / available_tokens.sum(), max_rate))
    mixture = Mixture(
        initial_rate,
        float(max_rate),
        (),
        tokens * weights,
        initial_rate * available_tokens,
    )

    # With this preconditioner, one unit step meets the targets unless a rate is clipped.
    preconditioner = np.linalg.pinv(overlap, rcond=1e-7, hermitian=True)

    def compute_loss(expected: np.ndarray) -> float:
        return (
            (mixture.targets - expected) @ preconditioner @ (mixture.targets - expected)
        )

    while np.abs(mixture.targets - mixture.expected).max() > tolerance * tokens:
        direction = preconditioner @ (mixture.targets - mixture.expected)
        steps = [(step_size * direction).tolist() for step_size in _STEP_SIZES]
        rates_df = computed_once(memberships, "rate", mixture.rate(col("membership")))
        step_totals = sum_domain_tokens(
            rates_df, [mixture.moved(col("rate"), col("membership"), s) for s in steps]
        )
        best = min(range(len(steps)), key=lambda i: compute_loss(step_totals[i]))
        if len(mixture.steps) == max_steps or compute_loss(
            step_totals[best]
        ) >= 0.999 * compute_loss(mixture.expected):
            log.warning(
                "mixed %s tokens instead of %s", mixture.expected, mixture.targets
            )
            break
        mixture = replace(
            mixture, steps=(*mixture.steps, steps[best]), expected=step_totals[best]
        )
    return mixture


def with_sampling_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``membership``, the ``rate`` from ``fit_mixture`` and sampled ``copies``.

    Domains missing from ``weights`` get zero weight. Null or empty text has no tokens and uses the
    priors as its membership. Duplicate rows are counted separately but sampled together. Rows with
    a null ID are sampled by a hash of their text.
    """
    classification = model.classify("text")
    memberships = stored(
        with_struct_fields(docs.select("text"), classification).drop("text")
    )
    mixture = fit_mixture(
        memberships, [weights.get(d, 0) for d in model.domains], tokens, max_rate
    )
    uniform_draw = uniform(
        lit("mixture"), lit(seed), coalesce("doc_id", xxhash64("text"))
    )
    return (
        with_struct_fields(docs, classification)
        .withColumn("rate", mixture.rate(col("membership")))
        .withColumn("copies", ceil(col("rate") - uniform_draw).cast("int"))
    )


def sample_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated as many times as ``with_sampling_rates`` samples it."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    rates_df = with_sampling_rates(packed, model, weights, tokens, max_rate, seed)
    return rates_df.select(inline(array_repeat("row", "copies")))


def _hash_features(words: Words) -> np.ndarray:
    return (words.hashes & (_NUM_FEATURES - 1)).view(np.int64)
