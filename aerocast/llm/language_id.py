"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; the strongest response of
each filter goes to a softmax over the languages. A filter is a table of weights per byte and
offset, so applying it means adding up table rows. The network is trained in NumPy on a bounded
sample and applied to every window of every text inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.tables import balanced_sample, in_batches
from aerocast.llm.text import encoded

WINDOW = 128  # bytes of a window
WIDTHS = (2, 3, 4)
FILTERS = 8  # per width
PER_LANGUAGE = 1500  # training texts of each language, one passage of each
PASSAGE = 512  # characters taken from a random place of a training text
UNKNOWN = "und"
_GROUP = 256  # windows scored at a time


@dataclass
class ByteNetwork:
    """Weights of the filters by width as (offset, byte, filter), and of the softmax."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def strongest(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter and where it is; `windows` has one row of bytes each."""
        best, where = [], []
        n = windows.shape[1] - max(WIDTHS) + 1
        for table in self.filters:
            response = table[0][windows[:, :n]]
            for offset in range(1, len(table)):
                response += table[offset][windows[:, offset : offset + n]]
            where.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, where[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to two neighbouring bytes: at offsets 0 and 1, and at 2 and 3."""
        none = np.zeros((256, FILTERS), np.float32)
        rows = [[table[o] if o < len(table) else none for o in range(4)] for table in self.filters]
        pair = lambda a, b: np.concatenate([(r[a][:, None] + r[b][None]).reshape(1 << 16, FILTERS) for r in rows], axis=1)
        return pair(0, 1), pair(2, 3)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter, by way of the tables for pairs of bytes."""
        first, second = self._pairs
        columns = windows.T.astype(np.int64)
        pairs = columns[:-1] * 256 + columns[1:]
        response = np.take(first, pairs[:-2], axis=0)
        response += np.take(second, pairs[2:], axis=0)
        return response.max(axis=0)

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        z = np.maximum(strongest + self.bias, 0) @ self.out + self.out_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def text_probabilities(self, data: bytes) -> np.ndarray:
        """Mean over all windows of a text; the last one is filled up with spaces."""
        total, step = np.zeros(len(self.languages)), WINDOW - max(WIDTHS) + 1
        count = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
        for first in range(0, count, _GROUP):
            n = min(_GROUP, count - first)
            part = data[first * step : (first + n - 1) * step + WINDOW].ljust((n - 1) * step + WINDOW)
            windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(part, np.uint8), WINDOW)[::step]
            total += self.probabilities(self.responses(windows)).sum(axis=0)
        return total / count


def train(texts: list[str], labels: list[str], rounds: int = 12, seed: int = 3) -> ByteNetwork:
    """Fit a network by AdaGrad over all windows of `texts`; no texts give a network without languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, targets = [], []
    for text, label in zip(texts, labels):
        data = encoded(text, lower=True)
        for at in range(0, max(1, len(data) - WINDOW // 2), WINDOW):
            rows.append(np.frombuffer(data[at : at + WINDOW].ljust(WINDOW), np.uint8))
            targets.append(languages.index(label))
    width = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(width, np.float32),
        rng.normal(0, 0.3, (width, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    if not rows:
        return net
    windows, targets = np.stack(rows), np.array(targets)
    weights = [*net.filters, net.bias, net.out, net.out_bias]
    squares = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(rounds):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            pick = order[at : at + 64]
            x, y = windows[pick], targets[pick]
            best, where = net.strongest(x)
            hidden = np.maximum(best + net.bias, 0)
            error = net.probabilities(best)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.out.T) * (hidden > 0)
            # Only the place of the strongest response takes part, so only its bytes learn.
            steps = []
            for i, table in enumerate(net.filters):
                step = np.zeros_like(table)
                for f in range(FILTERS):
                    k = i * FILTERS + f
                    for offset in range(len(table)):
                        np.add.at(step[offset, :, f], x[np.arange(len(x)), where[:, k] + offset], back[:, k])
                steps.append(step)
            for w, s, g in zip(weights, squares, [*steps, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                s += g * g
                w -= 0.1 * g / np.sqrt(s)
    return net


def train_on(labelled: DataFrame) -> ByteNetwork:
    """A network from `doc_id`, `text` and `lang`: at most about PER_LANGUAGE passages of PASSAGE
    characters for each language go to the training. Rows without text or language are left out."""
    usable = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    place = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    sample = balanced_sample(usable, "lang", "doc_id", PER_LANGUAGE).select("doc_id", F.substring("text", place, F.lit(PASSAGE)).alias("text"), "lang")
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text, r.lang))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row per input row: doc_id, lang_pred and score, the mean probability over all windows.

    Args:
        docs: `doc_id` and `text`; other columns are ignored. Null texts and texts without a letter
            get `und` and a score of 0, as do all texts if the network has learned no language.
            Of equally likely languages the first in alphabetical order is taken.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)  # some 20 kB, whatever the data's size

    def convert(columns: dict) -> dict:
        net, names, scores = sent.value, [], []
        for text in columns["text"]:
            if not net.languages or not any(map(str.isalpha, text or "")):
                names.append(UNKNOWN), scores.append(0.0)
                continue
            p = net.text_probabilities(encoded(text, lower=True))
            names.append(net.languages[int(p.argmax())]), scores.append(float(min(p.max(), 1.0)))
        return {"doc_id": columns["doc_id"], "lang_pred": names, "score": scores}

    return in_batches(docs.select("doc_id", "text"), f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double", convert)
