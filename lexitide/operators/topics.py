"""Topic modelling by expectation maximisation (Hofmann, 1999; Asuncion et al., 2009).

Each document is an unsplit row of a :mod:`count matrix <lexitide.operators.count_matrix>`. The model is a table
with one row per term, so the vocabulary can be arbitrarily large; only one total per topic is sent to the driver.
"""

import sys
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.operators.count_matrix import (
    CountMatrix,
    Tile,
    hash_to_uniform,
    sum_over_tiles,
)
from lexitide.sources.scratch import materialize_with_metrics

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small pseudo-counts keep every probability positive while still favouring sparse topic mixtures.
_TOPIC_PRIOR = 0.05
_TERM_PRIOR = 0.005
_ITERATIONS_PER_DOCUMENT = 20
# Fit documents in small chunks so their entries stay in the CPU cache.
_ENTRIES_PER_CHUNK = 1 << 13


def fit_topic_model(
    documents: CountMatrix, n_topics: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit a topic model, returning term-topic counts ``(term, vector)`` and document mixtures ``(id, vector)``."""
    if n_topics < 1 or iterations < 1:
        raise ValueError("there must be at least one topic and one iteration")
    metric_exprs = {
        f"total{topic}": F.sum(F.col("vector")[topic] + _TERM_PRIOR)
        for topic in range(n_topics)
    }
    model, totals = None, np.ones(n_topics, np.float32)
    for _ in range(iterations):
        model, metrics = materialize_with_metrics(
            sum_over_tiles(documents, model, partial(_compute_expected_counts, totals)),
            **metric_exprs,
        )
        totals = np.array([metrics[name] or 1 for name in metric_exprs], np.float32)
    mixtures = sum_over_tiles(
        documents,
        model,
        lambda tile, counts: (tile.ids, _fit_documents(totals, tile, counts)[1]),
    )
    return model.selectExpr("key AS term", "vector"), mixtures.selectExpr(
        "key AS id", "vector"
    )


def _compute_expected_counts(
    totals: np.ndarray, tile: Tile, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's expected count per topic under the current model."""
    term_probs, mixtures, ratios = _fit_documents(totals, tile, counts)
    return (
        tile.terms,
        term_probs * tile._replace(counts=ratios).by_term(mixtures, np.float64)[1],
    )


def _fit_documents(
    totals: np.ndarray, tile: Tile, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term probabilities, the most likely topic mixtures and each entry's count-to-probability ratio.

    Term probabilities are randomly initialised if there is no model yet.
    """
    term_probs = (
        (counts + _TERM_PRIOR) / totals
        if counts.size
        else -np.log(hash_to_uniform(tile.terms, len(totals)))
    )
    sizes = np.bincount(tile.row)
    row_offsets = np.append(0, np.cumsum(sizes))
    chunk_starts = np.unique(row_offsets[:-1] // _ENTRIES_PER_CHUNK, return_index=True)[
        1
    ]
    mixtures = np.empty((len(sizes), len(totals)), np.float32)
    ratios = np.empty_like(tile.counts)
    for low, high in pairwise([*chunk_starts, len(sizes)]):
        entries = slice(row_offsets[low], row_offsets[high])
        entry_probs = term_probs[tile.column[entries]].T.copy()
        mixtures[low:high], ratios[entries] = _fit_topic_mixtures(
            entry_probs, tile.counts[entries], sizes[low:high]
        )
    return term_probs, mixtures, ratios


def _fit_topic_mixtures(
    entry_probs: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_ratios(mixtures: np.ndarray) -> np.ndarray:
        return counts / np.einsum(
            "te,te->e", entry_probs, np.repeat(mixtures, sizes, axis=1)
        )

    mixtures = np.ones((len(entry_probs), len(sizes)), np.float32)
    for _ in range(_ITERATIONS_PER_DOCUMENT):
        mixtures = (
            mixtures
            * np.add.reduceat(
                entry_probs * compute_ratios(mixtures), np.cumsum(sizes) - sizes, axis=1
            )
            + _TOPIC_PRIOR
        )
        mixtures /= mixtures.sum(axis=0)
    return mixtures.T, compute_ratios(mixtures)
