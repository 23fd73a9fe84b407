"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads every text in both directions and gives each
byte a probability for each language; a document's probabilities are the means
over all its bytes. The network is trained here, by backpropagation through
time in numpy, on pieces of labelled documents. Texts are read in pieces of
``PIECE_BYTES``, all of them, so long texts cost no more memory than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.llm.pair_blocks import join_sized
from tableshift.llm.words import slices, text_bytes

NO_LANGUAGE = "und"
# The training sample: at most so many documents of each language, a few pieces of each.
DOCUMENTS_PER_LANGUAGE = 300
PIECES_PER_DOCUMENT = 4
TRAINING_BYTES = 64
EPOCHS = 12

PIECE_BYTES = 128
UNITS = 6
# Documents whose best language is less likely than this are rejected.
MIN_SCORE = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _read(codes: np.ndarray, table: np.ndarray, recurrent: np.ndarray, steps: list | None = None) -> np.ndarray:
    """States of one direction after each byte of many pieces (codes: place,
    piece). ``steps`` collects what the way back needs."""
    units = recurrent.shape[0]
    state = np.zeros((codes.shape[1], units), np.float32)
    states = np.empty((*codes.shape, units), np.float32)
    for t, code in enumerate(codes):
        given, kept = table.take(code, axis=0), state @ recurrent
        gates = _sigmoid(given[:, :2 * units] + kept[:, :2 * units])
        keep, reset = gates[:, :units], gates[:, units:]
        new = np.tanh(given[:, 2 * units:] + reset * kept[:, 2 * units:])
        if steps is not None:
            steps.append((state, keep, reset, new, kept[:, 2 * units:]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def _read_back(codes: np.ndarray, recurrent: np.ndarray, steps: list, slopes: np.ndarray) -> tuple:
    """Gradients of a direction's table and recurrent weights."""
    units = recurrent.shape[0]
    d_table, d_recurrent = np.zeros((256, 3 * units), np.float32), np.zeros_like(recurrent)
    d_state = np.zeros_like(slopes[0])
    for t in range(len(codes) - 1, -1, -1):
        state, keep, reset, new, kept = steps[t]
        d_state = d_state + slopes[t]
        d_new = d_state * (1 - keep) * (1 - new * new)
        d_keep = d_state * (state - new) * keep * (1 - keep)
        d_reset = d_new * kept * reset * (1 - reset)
        inner = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        np.add.at(d_table, codes[t], np.concatenate([d_keep, d_reset, d_new], axis=1))
        d_recurrent += state.T @ inner
        d_state = d_state * keep + inner @ recurrent.T
    return d_table, d_recurrent


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis, so that long rows are handled at once."""
    e = np.exp(x - x.max(axis=0))
    e /= e.sum(axis=0)
    return e


class ByteNetwork:
    """The network: weights of both directions and of the output layer."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = [(256, 3 * units), (units, 3 * units)] * 2 + [(2 * units, len(languages)), (len(languages),)]
        self.languages = languages
        self.weights = [(rng.standard_normal(s) * 0.3).astype(np.float32) for s in shapes]

    def _states(self, codes: np.ndarray, steps: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        ahead, ahead_own, behind, behind_own, _, _ = self.weights
        return (_read(codes, ahead, ahead_own, steps[0]),
                _read(codes[::-1], behind, behind_own, steps[1])[::-1])

    def _label(self, states: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        out, bias = self.weights[4:]
        units = len(out) // 2
        both = [part.T @ s.reshape(-1, units).T for part, s in zip((out[:units], out[units:]), states)]
        return _softmax(both[0] + both[1] + bias[:, None]).reshape(len(bias), *states[0].shape[:2])

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """(language, place, piece) for bytes by (place, piece)."""
        return self._label(self._states(codes))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        _, ahead_own, _, behind_own, out, _ = self.weights
        steps: tuple[list, list] = ([], [])
        states = self._states(codes, steps)
        slope = self._label(states)
        slope[labels, :, np.arange(len(labels))] -= 1
        slope = np.moveaxis(slope, 0, 2) / np.float32(codes.size)
        d_states, units = slope @ out.T, len(ahead_own)
        flat = slope.reshape(-1, slope.shape[2])
        return [*_read_back(codes, ahead_own, steps[0], d_states[:, :, :units]),
                *_read_back(codes[::-1], behind_own, steps[1], d_states[::-1, :, units:]),
                np.concatenate(states, axis=2).reshape(-1, 2 * units).T @ flat, flat.sum(axis=0)]

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 128,
              rate: float = 0.02, seed: int = 0) -> None:
        """Fit the weights (Adam) to pieces of bytes by (place, piece)."""
        rng, step = np.random.default_rng(seed), 0
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), batch):
                rows, step = order[start:start + batch], step + 1
                for w, g, m, s in zip(self.weights, self.gradients(codes[:, rows], labels[rows]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into pieces: bytes by (place, piece), the number of bytes
    in each piece, and the text it belongs to."""
    sizes = np.diff(offsets)
    counts = -(-sizes // length)
    text = np.repeat(np.arange(len(sizes)), counts)
    inside = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
    at = (offsets[text] + inside)[None, :] + np.arange(length)[:, None]
    return data[np.minimum(at, len(data) - 1)], np.minimum(sizes[text] - inside, length), text


def train_language_network(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork:
    """Train on the labelled rows of ``docs`` (doc_id, text, lang).

    The sample holds about ``per_language`` documents of each language, chosen
    by a hash of doc_id; rows without text or lang are not used.
    """
    labelled = docs.where("text is not null and text <> '' and lang is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("documents") < per_language * 1_000_000
    number = F.explode(F.sequence(F.lit(0), F.lit(PIECES_PER_DOCUMENT - 1)))
    start = (F.col("n") * F.char_length("text") / PIECES_PER_DOCUMENT).cast("int") + 1
    rows = (labelled.join(F.broadcast(counts), "lang").where(share).select("doc_id", "lang", "text", number.alias("n"))
                    .select("lang", F.substring("text", start, F.lit(TRAINING_BYTES)).alias("piece"), "doc_id", "n")
                    .orderBy("doc_id", "n").collect())
    languages = sorted({r.lang for r in rows})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        padded = b"".join((r.piece.encode() * TRAINING_BYTES)[:TRAINING_BYTES] for r in rows)
        codes = np.frombuffer(padded, np.uint8).reshape(len(rows), TRAINING_BYTES).T
        network.train(codes, np.array([languages.index(r.lang) for r in rows]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    The score is the mean probability of the predicted language. Texts that are
    null or have no letter get ``und`` and 0, as do all texts if the network
    knows no language. Other columns are ignored.
    """
    names = [*network.languages, NO_LANGUAGE]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, column in slices(batch.column(1)):
                filled = pc.fill_null(column, "")
                data, offsets = text_bytes(filled)
                total = np.zeros((len(column), len(network.languages)))
                if len(data) and network.languages:
                    codes, sizes, text = _pieces(data, offsets, PIECE_BYTES)
                    chances = network.probabilities(codes)
                    chances *= np.arange(PIECE_BYTES)[:, None] < sizes
                    np.add.at(total, text, chances.sum(axis=1).T)
                    total /= np.maximum(np.diff(offsets), 1)[:, None]
                lettered = pc.match_substring_regex(filled, r"\p{L}").to_numpy(zero_copy_only=False)
                known = lettered & bool(network.languages)
                best = np.where(known, total.argmax(axis=1) if network.languages else 0, len(names) - 1)
                score = np.where(known, total.max(axis=1, initial=0), 0).clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(column)), pa.array([names[i] for i in best], pa.string()),
                     pa.array(score)], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame, learn: Column | None = None, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents with a recognisable language, with all their columns.

    The network learns from the rows of ``docs`` that ``learn`` selects."""
    network = train_language_network(docs if learn is None else docs.where(learn))
    rejected = (predict_languages(docs, network).where((F.col("lang_pred") == NO_LANGUAGE) | (F.col("score") < min_score))
                .select("doc_id").distinct().checkpoint())
    return join_sized(docs, rejected, "doc_id", "left_anti")
