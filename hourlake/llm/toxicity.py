"""Detect toxic passages as the maximum-scoring segments of a text.

1. Words and their stems are assigned toxic vs. clean log-odds under Dirichlet priors.
2. A linear scan finds every maximal segment of a text's log-odds (Ruzzo and Tompa, 1999).
3. Clean text of ``n`` words is expected to have ``K n exp(-lambda S)`` segments scoring at least
   ``S`` by chance (Karlin and Altschul, 1990). This E-value identifies significant segments, so a
   short insult in a long text is detected without penalising long texts for their length.
4. The segments' surprisals are summed and calibrated to a probability with a logistic curve.

Steps 3 and 4 are fitted on out-of-fold scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    size,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from hourlake.llm.frames import (
    sample_labelled_docs,
    get_unused_column_name,
    make_text_udf,
)
from hourlake.llm.words import (
    Words,
    lengths_to_offsets,
    hash_ranges,
    make_list_array,
    lengths_to_parent_indices,
    iter_slices,
    make_struct_array,
)
from hourlake.operators.columns import computed_once
from hourlake.session import stored

THRESHOLD = 0.3

# Stems are byte prefixes of a word. They generalise to word forms not seen in training.
STEM_BYTES = (4, 5, 6, 7, 8, 10)

# A word repeated within this many words does not count as new evidence.
REPEAT_WINDOW_WORDS = 64

_NUM_FOLDS = 4
_FOLD_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]

# The prior probability that a token is a toxicity cue rather than neutral, and the pseudocount
# that smooths cue counts towards the pooled rate.
_CUE_PRIOR = 1e-4
_PSEUDOCOUNT = 2.0

# Minimum penalty per neutral word, so that a passage cannot extend indefinitely.
_MIN_COST = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Per-token log-odds for toxicity cues, plus one shared value for all neutral tokens."""

    tokens: pd.Index
    log_odds: np.ndarray
    neutral: float

    def scan(self, text: Column | str) -> Column:
        """Return a struct column with each text's ``n_words`` and maximal ``segments``."""
        segment_type = "struct<start: bigint, end: bigint, log_odds: double>"
        return_type = f"struct<n_words: bigint, segments: array<{segment_type}>>"
        return make_text_udf(self._scan, return_type)(text)

    def _scan(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        log_odds = self._odds_of(words)
        cues = _drop_repeated_cues(words, np.flatnonzero(log_odds))
        word_segments = [
            segment
            for low, high in pairwise(np.unique(np.searchsorted(cues, words.bounds)))
            for segment in find_maximal_segments(
                cues[low:high].tolist(), log_odds[cues[low:high]].tolist(), self.neutral
            )
        ]
        word_segments = np.array(
            word_segments, [("first", np.int64), ("last", np.int64), ("score", float)]
        )
        start, end = words.spans(word_segments["first"], word_segments["last"])
        segments = make_struct_array(
            start=start, end=end, log_odds=word_segments["score"].copy()
        )
        offsets = np.searchsorted(word_segments["first"], words.bounds)
        return make_struct_array(
            n_words=words.counts, segments=make_list_array(offsets, segments)
        )

    def _odds_of(self, words: Words) -> np.ndarray:
        """Return the log-odds of each word's strongest cue, or 0 if it has none."""
        positions, codes = words.distinct()
        starts = words.starts[positions]
        ends = words.ends[positions]
        lookup = np.append(self.log_odds, 0.0)
        log_odds = lookup[self.tokens.get_indexer(words.hashes[positions])]
        for length in STEM_BYTES:
            eligible = np.flatnonzero(ends - starts >= length)
            stem_hashes = (
                hash_ranges(
                    words.data, starts[eligible], np.full(len(eligible), length)
                )
                + length
            )
            log_odds[eligible] = np.maximum(
                log_odds[eligible], lookup[self.tokens.get_indexer(stem_hashes)]
            )
        return log_odds[codes]


@dataclass(frozen=True)
class NullModel:
    """Clean-text model: ``rate`` segments per word, with exponential score decay ``decay``."""

    rate: float
    decay: float

    def surprise(self, scanned: Column, segment: Column) -> Column:
        """Return a segment's surprisal, the negative log of its E-value."""
        return self.decay * segment["log_odds"] - log(self.rate * scanned["n_words"])

    def evidence(self, scanned: Column) -> Column:
        """Return ``log1p`` of the total surprisal of segments with an E-value below 1."""
        return log1p(
            aggregate(
                scanned["segments"],
                lit(0.0),
                lambda acc, segment: acc
                + greatest(self.surprise(scanned, segment), lit(0.0)),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``floor`` is the toxic fraction among texts with no evidence."""

    lexicon: Lexicon
    chance: NullModel
    floor: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_cues: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` documents are sampled, and duplicates count once. The model keeps the
    ``max_cues`` most informative tokens. Null ids and labels are ignored, and an id with both
    labels is treated as toxic. Without toxic examples, the model flags nothing as toxic.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_examples)
    is_toxic = col("label").cast("int") > 0
    fold = pmod("family", lit(_NUM_FOLDS))
    examples = stored(
        sample.select("text", is_toxic.alias("toxic"), fold.alias("fold"))
    )
    token_hashes, stem_lengths, counts, totals = _count_tokens(examples, max_cues)

    def fit_lexicon(fold_mask: np.ndarray) -> Lexicon:
        return _build_lexicon(
            token_hashes,
            stem_lengths,
            counts[:, fold_mask].sum(axis=1),
            totals[fold_mask].sum(axis=0),
        )

    held_out_dfs = [
        examples.where(col("fold") == fold).select(
            "toxic",
            fit_lexicon(np.arange(_NUM_FOLDS) != fold).scan("text").alias("scanned"),
        )
        for fold in range(_NUM_FOLDS)
    ]
    scanned_df = stored(reduce(DataFrame.union, held_out_dfs))
    null_model = _fit_null_model(scanned_df.where(~col("toxic")).select("scanned.*"))
    calibration_data = scanned_df.select(
        null_model.evidence(col("scanned")), "toxic"
    ).toArrow()
    curve_params = _fit_calibration_curve(
        *(column.to_numpy() for column in calibration_data.columns)
    )
    return ToxicityModel(fit_lexicon(np.arange(_NUM_FOLDS)), null_model, *curve_params)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and its toxic ``passages``.

    Passages are segments with an ``e_value`` of at most ``max_e_value``. Their ``start`` and
    ``end`` are zero-based code point offsets, end exclusive. Scoring depends only on the text and
    needs no shuffle, so duplicate rows get the same score. A null or empty text gets the minimum
    score and no passages.
    """
    temp_col = get_unused_column_name(docs, "_scanned")
    scanned = col(temp_col)
    logit = model.intercept + model.slope * model.chance.evidence(scanned)
    scored_segments = transform(
        scanned["segments"],
        lambda segment: segment.withField(
            "e_value", exp(-model.chance.surprise(scanned, segment))
        ),
    )
    output_columns = {
        "score": model.floor + (1 - model.floor) / (1 + exp(-logit)),
        "passages": F.filter(
            scored_segments, lambda segment: segment["e_value"] <= max_e_value
        ),
    }
    return (
        computed_once(docs, temp_col, model.lexicon.scan("text"))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the original rows whose toxicity score is below ``threshold``."""
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.where(col("score") < threshold).select("row.*")


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_score: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal segment in linear time.

    The sequence has positive ``scores`` at ``positions`` and a negative ``gap_score`` elsewhere.
    """
    # Each entry holds the cumulative score before and after a segment, its first and last
    # position, and the index of the nearest earlier entry that starts at a lower cumulative score.
    stack = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        start_total = total + gap_score * (position - prev_position - 1)
        total = start_total + score
        prev_position = position
        first, lower_idx = position, len(stack) - 1
        while lower_idx >= 0:
            entry_start_total, entry_end_total, entry_first, _, entry_lower_idx = stack[
                lower_idx
            ]
            if entry_start_total < start_total:
                if entry_end_total >= total:
                    break
                start_total, first = entry_start_total, entry_first
                del stack[lower_idx:]
            lower_idx = entry_lower_idx
        stack.append((start_total, total, first, position, lower_idx))
    return [
        (first, last, end_total - start_total)
        for start_total, end_total, first, last, _ in stack
    ]


def _drop_repeated_cues(words: Words, cues: np.ndarray) -> np.ndarray:
    cues = cues[np.argsort(words.hashes[cues], kind="stable")]
    is_repeat = (np.diff(words.hashes[cues]) == 0) & (np.diff(words.text_of(cues)) == 0)
    return np.sort(
        np.delete(
            cues, 1 + np.flatnonzero(is_repeat & (np.diff(cues) <= REPEAT_WINDOW_WORDS))
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word by fold and label."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 1 << 21):
            texts, is_toxic, fold = batch[row_slice].columns
            words = Words.folded(texts)
            positions, codes = words.distinct()
            word_doc_pairs = pd.unique(
                codes.astype(np.int64) * len(texts)
                + lengths_to_parent_indices(words.counts)
            )
            column_idx = 2 * fold.to_numpy() + is_toxic.to_numpy(zero_copy_only=False)
            counts = np.zeros((len(_FOLD_COUNT_COLUMNS), len(positions)), np.int64)
            np.add.at(
                counts,
                (column_idx[word_doc_pairs % len(texts)], word_doc_pairs // len(texts)),
                1,
            )
            yield pa.record_batch(
                [words.spelled(positions), *counts], ["token", *_FOLD_COUNT_COLUMNS]
            )


def _count_tokens(examples: DataFrame, max_cues: int) -> tuple[np.ndarray, ...]:
    """Return the hashes, stem lengths and counts of candidate cues, plus totals over all words."""
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in _FOLD_COUNT_COLUMNS
    ]
    schema = ", ".join(
        ["token binary", *(f"{name} bigint" for name in _FOLD_COUNT_COLUMNS)]
    )
    word_counts_df = stored(
        examples.mapInArrow(_count_words, schema).groupBy("token").agg(*sum_exprs)
    )
    totals = np.array(word_counts_df.agg(*sum_exprs).first()).reshape(_NUM_FOLDS, 2)
    toxic_fraction = _estimate_toxic_fraction(totals.sum(axis=0))

    n_clean, n_toxic = (
        sum(map(col, _FOLD_COUNT_COLUMNS[label::2])) for label in (0, 1)
    )
    residual = (n_toxic - toxic_fraction * (n_clean + n_toxic)) / sqrt(
        n_clean + n_toxic
    )
    stem_length = col("stem")
    token = when(stem_length > 0, substring("token", 1, stem_length)).otherwise(
        col("token")
    )
    candidates = (
        word_counts_df.withColumn("stem", explode(lit([0, *STEM_BYTES])))
        .where(F.length("token") >= stem_length)
        .groupBy(token.alias("token"), "stem")
        .agg(*sum_exprs)
        .where(
            (n_toxic >= 3)
            & (residual > 3 * math.sqrt(toxic_fraction * (1 - toxic_fraction)))
        )
        .orderBy(residual.desc(), "token", "stem")
        .limit(max_cues)
        .toArrow()
    )
    token_bytes = candidates["token"].to_pylist()
    stem_lengths = candidates["stem"].to_numpy()
    lengths = np.array([len(value) for value in token_bytes], np.int64)
    data = np.frombuffer(b"".join(token_bytes), np.uint8)
    hashes = hash_ranges(
        data, lengths_to_offsets(lengths)[:-1], lengths
    ) + stem_lengths.astype(np.uint64)
    counts = np.stack(
        [candidates[name].to_numpy() for name in _FOLD_COUNT_COLUMNS], axis=1
    )
    return hashes, stem_lengths, counts.reshape(-1, _NUM_FOLDS, 2), totals


def _estimate_toxic_fraction(totals: np.ndarray) -> float:
    return float((totals[1] + 1) / (totals.sum() + 2))


def _build_lexicon(
    token_hashes: np.ndarray,
    stem_lengths: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> Lexicon:
    """Build a lexicon of posterior log-odds for tokens more likely to be cues than neutral."""
    (n_clean, n_toxic), toxic_fraction = counts.T, _estimate_toxic_fraction(totals)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    cue_loglik = (
        log_gamma(n_toxic + 1)
        + log_gamma(n_clean + 1)
        - log_gamma(n_toxic + n_clean + 2)
    )
    neutral_loglik = n_toxic * math.log(toxic_fraction) + n_clean * math.log1p(
        -toxic_fraction
    )
    toxic_freq = n_toxic / toxic_fraction + _PSEUDOCOUNT
    clean_freq = n_clean / (1 - toxic_fraction) + _PSEUDOCOUNT
    is_cue = (
        (cue_loglik + math.log(_CUE_PRIOR) > neutral_loglik)
        & (toxic_freq > clean_freq)
        & (n_toxic > n_clean)
    )

    # The probability mass that cues gain in toxic text is subtracted from the neutral words.
    excess_mass = np.bincount(
        stem_lengths[is_cue], (toxic_freq - clean_freq)[is_cue]
    ) / (totals.sum() + 2)
    neutral_log_odds = math.log1p(-min(excess_mass.max(initial=_MIN_COST), 0.5))
    return Lexicon(
        pd.Index(token_hashes[is_cue]),
        np.log(toxic_freq / clean_freq)[is_cue],
        neutral_log_odds,
    )


def _fit_null_model(clean_df: DataFrame) -> NullModel:
    """Fit by maximum likelihood, adding one pseudo-segment in case the examples have none."""
    doc_score = aggregate(
        "segments", lit(0.0), lambda acc, segment: acc + segment["log_odds"]
    )
    totals = clean_df.agg(
        F.sum("n_words"), F.sum(size("segments")), F.sum(doc_score)
    ).first()
    n_words, n_segments, total_score = (1 + (value or 0) for value in totals)
    return NullModel(n_segments / n_words, n_segments / total_score)


def _fit_calibration_curve(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Return the floor, intercept and slope of a logistic fit with Platt's smoothed labels."""
    no_evidence = evidence == 0
    floor = float((is_toxic & no_evidence).sum() / (no_evidence.sum() + 1))
    # Add one clean pseudo-observation with zero evidence to constrain the curve's lower end.
    evidence, is_toxic = (
        np.append(values[~(is_toxic & no_evidence)], False)
        for values in (evidence, is_toxic)
    )
    if not is_toxic.any():
        return floor, -math.inf, 0.0
    target = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    design = np.stack([np.ones(len(evidence)), evidence], axis=1)
    weights = np.zeros(2)
    for _ in range(100):
        fitted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - fitted))
        weights += step / max(1.0, np.abs(step).max())
    return floor, float(weights[0]), max(float(weights[1]), 0.0)
