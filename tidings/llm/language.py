"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every byte
position a probability for each language; a document's probabilities are the
mean over all its positions. Training is backpropagation through time in numpy
on a bounded sample of labelled excerpts; prediction runs inside Spark tasks on
whole texts, cut into windows so that many positions advance together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
HIDDEN = 8
WINDOW = 128  # bytes that one run of the network reads
PAD = 256  # the row after the 256 byte values; reading it clears the state
# Windows processed together, and bytes gathered before they are processed.
_BLOCK = 1024
_GATHER = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Weights: ``inputs`` [2, 257, 3H], ``recurrent`` [2, 3H, H], ``output`` [2, L, H], ``bias`` [L]."""

    languages: tuple[str, ...]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _step(state: np.ndarray, x: np.ndarray, recurrent: np.ndarray):
    """One gated recurrent step for a batch; columns are sequences."""
    hidden = state.shape[0]
    carried = recurrent @ state
    gates = np.tanh(x[: 2 * hidden] + carried[: 2 * hidden])
    gates *= 0.5
    gates += 0.5
    keep, reset = gates[:hidden], gates[hidden:]
    fresh = np.tanh(x[2 * hidden :] + reset * carried[2 * hidden :])
    return fresh + keep * (state - fresh), keep, reset, fresh, carried[2 * hidden :]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=0))
    return scores / scores.sum(axis=0)


def position_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Probabilities [position, language, window] for byte windows [window, position]."""
    steps, hidden = windows.shape[1], model.recurrent.shape[2]
    forward = np.empty((steps, hidden, len(windows)), np.float32)
    state = np.zeros((hidden, len(windows)), np.float32)
    for t in range(steps):
        state = forward[t] = _step(state, model.inputs[0].take(windows[:, t], axis=0).T, model.recurrent[0])[0]
    out = np.empty((steps, len(model.languages), len(windows)), np.float32)
    state = np.zeros((hidden, len(windows)), np.float32)
    for t in reversed(range(steps)):
        state = _step(state, model.inputs[1].take(windows[:, t], axis=0).T, model.recurrent[1])[0]
        out[t] = _softmax(model.output[0] @ forward[t] + model.output[1] @ state + model.bias[:, None])
    return out


def _gradients(model: LanguageModel, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over real positions."""
    count, steps = windows.shape
    hidden = model.recurrent.shape[2]
    traces, states = [], np.zeros((2, steps, hidden, count), np.float32)
    for side in (0, 1):
        state, trace = np.zeros((hidden, count), np.float32), {}
        for t in range(steps) if side == 0 else reversed(range(steps)):
            before = state
            state, *parts = _step(state, model.inputs[side].take(windows[:, t], axis=0).T, model.recurrent[side])
            trace[t], states[side, t] = (before, *parts), state
        traces.append(trace)
    scores = np.einsum("slh,sthb->tlb", model.output, states) + model.bias[None, :, None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    error = scores / scores.sum(axis=1, keepdims=True)
    error[:, labels, np.arange(count)] -= 1
    real = (windows != PAD).T
    error *= real[:, None, :] / max(1, real.sum())
    d_output = np.einsum("tlb,sthb->slh", error, states)
    d_inputs, d_recurrent = np.zeros_like(model.inputs), np.zeros_like(model.recurrent)
    for side in (0, 1):
        from_output = np.einsum("lh,tlb->thb", model.output[side], error)
        d_state, d_x = np.zeros((hidden, count), np.float32), np.empty((steps, 3 * hidden, count), np.float32)
        for t in reversed(range(steps)) if side == 0 else range(steps):
            before, keep, reset, fresh, carried = traces[side][t]
            d_state = d_state + from_output[t]
            d_fresh = d_state * (1 - keep) * (1 - fresh**2)
            d_keep = d_state * (before - fresh) * 2 * keep * (1 - keep)
            d_reset = d_fresh * carried * 2 * reset * (1 - reset)
            d_x[t] = np.concatenate([d_keep, d_reset, d_fresh])
            d_carried = np.concatenate([d_keep, d_reset, d_fresh * reset])
            d_recurrent[side] += d_carried @ before.T
            d_state = d_state * keep + model.recurrent[side].T @ d_carried
        flat, rows = d_x.transpose(0, 2, 1).reshape(-1, 3 * hidden), windows.T.ravel()
        for k in range(3 * hidden):
            d_inputs[side, :, k] = np.bincount(rows, weights=flat[:, k], minlength=PAD + 1)
    return [d_inputs, d_recurrent, d_output, error.sum(axis=(0, 2))]


def _cleared(inputs: np.ndarray, hidden: int) -> None:
    """Padding closes both gates, which sets the state to zero."""
    inputs[:, PAD, : 2 * hidden] = -30
    inputs[:, PAD, 2 * hidden :] = 0


def train(
    excerpts: list[bytes], labels: list[str], steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 0
) -> LanguageModel:
    """Fit the network to labelled excerpts; each step takes random windows of them."""
    languages = tuple(sorted(set(labels)))
    random = np.random.default_rng(seed)
    size, length = HIDDEN, WINDOW // 2
    weights = [
        random.normal(0, 0.3, (2, PAD + 1, 3 * size)),
        random.normal(0, size**-0.5, (2, 3 * size, size)),
        random.normal(0, 0.3, (2, len(languages), size)),
        np.zeros(len(languages)),
    ]
    weights = [w.astype(np.float32) for w in weights]
    _cleared(weights[0], size)
    usable = [(e.lower(), languages.index(lang)) for e, lang in zip(excerpts, labels) if e]
    if not usable or len(languages) < 2:
        return LanguageModel(languages, *weights)
    by_language = [[e for e, k in usable if k == lang] for lang in range(len(languages))]
    present = [k for k, group in enumerate(by_language) if group]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        target = np.array(present)[random.integers(0, len(present), batch)]
        windows = np.full((batch, length), PAD, np.int64)
        for row, k in enumerate(target):
            text = by_language[k][random.integers(len(by_language[k]))]
            start = random.integers(0, max(1, len(text) - length + 1))
            piece = np.frombuffer(text, np.uint8)[start : start + (length if row % 2 else random.integers(4, length))]
            windows[row, : len(piece)] = piece
        gradients = _gradients(LanguageModel(languages, *weights), windows, target)
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients))
        pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
        for w, g, m, v in zip(weights, gradients, first, second):
            g = g * min(1.0, 1.0 / max(norm, 1e-9))
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        _cleared(weights[0], size)
    return LanguageModel(languages, *weights)


def _pooled(model: LanguageModel, texts) -> np.ndarray:
    """Mean position probabilities [text, language] of whole texts (zero where empty)."""
    total, count = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    pieces: list[tuple[int, bytes]] = []

    def process() -> None:
        starts = np.cumsum([0] + [-(-len(p) // WINDOW) for _, p in pieces])
        flat = np.full(starts[-1] * WINDOW, PAD, np.int64)
        for (_, piece), start in zip(pieces, starts):
            flat[start * WINDOW : start * WINDOW + len(piece)] = np.frombuffer(piece, np.uint8)
        windows = flat.reshape(-1, WINDOW)
        owners = np.repeat([k for k, _ in pieces], np.diff(starts))
        for at in range(0, len(windows), _BLOCK):
            block, own = windows[at : at + _BLOCK], owners[at : at + _BLOCK]
            real = (block != PAD).T
            sums = np.einsum("tlb,tb->bl", position_probabilities(model, block), real.astype(np.float32))
            np.add.at(total, own, sums)
            np.add.at(count, own, real.sum(axis=0))
        pieces.clear()

    gathered = 0
    for k, text in enumerate(texts):
        data = text.encode("utf-8", "replace").lower()
        for at in range(0, len(data), _GATHER - _GATHER % WINDOW):
            pieces.append((k, data[at : at + _GATHER - _GATHER % WINDOW]))
            gathered += len(pieces[-1][1])
            if gathered >= _GATHER:
                process()
                gathered = 0
    if pieces:
        process()
    return total / np.maximum(count, 1)[:, None]


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct (language, score) of whole texts.

    Null texts, texts without a letter, and every text when the model knows no
    language get ``und`` with score 0.
    """

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        values = [t if t is not None and model.languages and any(map(str.isalpha, t)) else "" for t in texts]
        if not model.languages:
            return pd.DataFrame({"language": [UNDETERMINED] * len(values), "score": 0.0})
        share = _pooled(model, values)
        best = share.argmax(axis=1)
        known = np.array([bool(v) for v in values], bool)
        return pd.DataFrame(
            {
                "language": np.where(known, np.array(model.languages, object)[best], UNDETERMINED),
                "score": np.where(known, np.clip(share.max(axis=1), 0, 1).round(4), 0.0),
            }
        )

    return predicted(text)


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 500, excerpts: int = 3
) -> LanguageModel:
    """Train on a bounded sample: about ``per_language`` texts of each language.

    Texts are chosen by their hash, copies count once, and each gives ``excerpts``
    pieces of up to 256 characters from hashed places in the whole text. Rows without
    a text or a label are not used; a table without any gives a model that
    knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null and lang <> ''"
    )
    rows = rows.withColumn("hash", F.xxhash64("text", F.lit(7)))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.2 * per_language / n))])
    hashed = F.pmod("hash", F.lit(1 << 53)) / (1 << 53)
    pieces = F.transform(
        F.sequence(F.lit(1), F.lit(excerpts)),
        lambda i: F.substring(
            "text", (F.pmod(F.xxhash64("text", i), F.greatest(F.length("text") - 200, F.lit(1))) + 1).cast("int"), F.lit(256)
        ),
    )
    sample = (
        rows.where(hashed < F.try_element_at(share, F.col("lang")))
        .select("lang", "hash", pieces.alias("pieces"))
        .distinct()
        .limit(2 * per_language * len(counts))
        .collect()
    )
    pairs = sorted((p, r["lang"]) for r in sample for p in r["pieces"])
    return train([p.encode("utf-8", "replace") for p, _ in pairs], [lang for _, lang in pairs])
