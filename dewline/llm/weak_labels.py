"""Weak supervision: combine overlapping labelling functions, estimating their accuracies by expectation-maximisation.

The label model follows data programming (Ratner et al., 2016). Each labelling function votes 1 (high quality),
-1 (low quality) or 0 (abstain), and has its own unknown accuracy when it does not abstain.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dewline.llm.blocks import (
    Words,
    mix64,
    run_start_mask,
    iter_text_blocks,
    window_hashes,
)

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for on with as was by be this are from at or "
    "der die das und zu den von mit ist nicht ein eine des dem im auf für sich als "
    "le la les de et un une du en que est pour dans qui sur pas par au "
    "el los las y del se por con no para al su una es"
).split()

# Labelling functions, as SQL expressions over :meth:`WordProfile.signals`. Ratios are relative to a text's word count.
LABELLERS = {
    "plain_words": "CASE WHEN plain >= 0.85 THEN 1 WHEN plain < 0.7 AND words >= 5 THEN -1 END",
    "symbols": "CASE WHEN symbolic > 0.15 THEN -1 END",
    "noise": (
        "CASE WHEN symbolic + shouted + stuttered > 0.25 THEN -1 WHEN symbolic + shouted + echoed < 0.08 THEN 1 END"
    ),
    "shouting": "CASE WHEN shouted > 0.3 AND words >= 5 THEN -1 END",
    "stutter": "CASE WHEN stuttered > 0.2 AND words >= 10 THEN -1 END",
    "echo": "CASE WHEN echoed > 0.5 THEN -1 END",
    "vocabulary": "CASE WHEN words >= 30 AND different * words < 2 * sqrt(words) THEN -1 END",
    "function_words": (
        "CASE WHEN functional < 0.03 AND words >= 50 THEN -1 "
        "WHEN functional BETWEEN 0.15 AND 0.6 AND plain >= 0.8 AND stuttered < 0.1 THEN 1 END"
    ),
    "sentences": (
        "CASE WHEN closing < 0.01 AND words >= 50 THEN -1 "
        "WHEN closing >= 0.03 AND plain >= 0.8 AND stuttered < 0.1 THEN 1 END"
    ),
}

_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
_CLASS_MEMBERS = {
    _SMALL: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".!?",
    _PAUSE: b",;:'\"()-",
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in _CLASS_MEMBERS.items()
                if byte in chars
            ),
            _SYMBOL,
        )
        for byte in range(256)
    ]
)

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10.0


class WordProfile:
    """Per-word features of a batch of texts, used for labelling and scoring: hash, word shape and repetition."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = Words(texts)
        data = np.frombuffer(words.block.data, np.uint8)
        self.counts = words.counts
        self.owners = words.owners()
        self.hashes = words.hashes()
        self.sizes = words.ends - words.starts
        self.first = _CLASS_OF_BYTE[data[words.starts]]
        self.last = _CLASS_OF_BYTE[data[words.ends - 1]]
        self.second = _CLASS_OF_BYTE[data[np.minimum(words.starts + 1, words.ends - 1)]]
        self.second_last = _CLASS_OF_BYTE[
            data[np.maximum(words.ends - 2, words.starts)]
        ]
        self._in_text = (
            self.hashes ^ mix64(np.arange(len(texts), dtype=np.uint64))[self.owners]
        )
        self.stuttered = ~run_start_mask(self._in_text)

    def signals(self) -> dict[str, np.ndarray]:
        """Return each text's word count and the fraction of its words that have each feature."""
        function_word_hashes = Words([" ".join(FUNCTION_WORDS).encode()]).hashes()
        is_uppercase = (
            (self.first == _CAPITAL) & (self.second == _CAPITAL) & (self.sizes > 1)
        )
        is_symbolic = (self.first == _SYMBOL) | (self.last == _SYMBOL)
        is_symbolic |= (self.last == _STOP) & (self.second_last == _STOP)
        feature_masks = {
            "plain": (np.minimum(self.first, self.second) <= _CAPITAL)
            & ~is_symbolic
            & ~is_uppercase,
            "symbolic": is_symbolic,
            "shouted": is_uppercase,
            "closing": (self.last == _STOP) & ~is_symbolic,
            "functional": np.isin(self.hashes, function_word_hashes),
            "stuttered": self.stuttered,
            "different": _unique_key_mask(self._in_text),
            "echoed": ~_unique_key_mask(window_hashes(self._in_text, 4)),
        }
        text_ids = {
            name: self.owners[np.flatnonzero(mask)]
            for name, mask in feature_masks.items()
        }
        word_counts = np.maximum(self.counts, 1)
        ratios = {
            name: np.bincount(ids, minlength=len(word_counts)) / word_counts
            for name, ids in text_ids.items()
        }
        return {"words": self.counts.astype(float), **ratios}


class LabelModel(NamedTuple):
    """The estimated accuracy of each labelling function, and the class prior for high-quality text."""

    accuracies: np.ndarray
    good_share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is high quality, for each row of votes."""
        log_odds = votes @ _logit(self.accuracies) + _logit(self.good_share)
        return (1 + np.tanh(log_odds / 2)) / 2


def compute_word_signals(text: Column) -> Column:
    """Compute :meth:`WordProfile.signals` over the full text and return them as a struct column."""

    def compute_batch_signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, block in iter_text_blocks(texts):
                yield pa.record_batch(WordProfile(block).signals()).to_struct_array()

    return arrow_udf(
        compute_batch_signals,
        ", ".join(f"{name} double" for name in WordProfile([b""]).signals()),
    )(text)


def fit_label_model(
    vote_patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate labelling function accuracies from vote pattern counts, without ground-truth labels.

    A weak better-than-random prior breaks the symmetry between the classes and regularises low-coverage functions.
    """
    model = LabelModel(np.full(vote_patterns.shape[1], _PRIOR_ACCURACY), 0.5)
    for _ in range(10_000):
        posterior = model.posterior(vote_patterns)
        correct_votes = (counts * posterior) @ (vote_patterns > 0) + (
            counts * (1 - posterior)
        ) @ (vote_patterns < 0)
        accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (vote_patterns != 0) + _PRIOR_VOTES
        )
        previous_model = model
        model = LabelModel(
            accuracies, float((counts @ posterior + 1) / (counts.sum() + 2))
        )
        if np.abs(model.accuracies - previous_model.accuracies).max() < tolerance:
            break
    return model


def _unique_key_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one occurrence of each key."""
    sort_order = np.argsort(keys)
    mask = np.zeros(len(keys), bool)
    mask[sort_order[run_start_mask(keys[sort_order])]] = True
    return mask


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
