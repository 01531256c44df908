"""Toxic spans by a linear-chain conditional random field over words.

Labels exist for documents, not for words. Words of toxic documents whose features hardly occur in
clean ones count as the labelled toxic words; the field learns from them, so that a word's
neighbours take part in its tag. Forward-backward probabilities of all words of a text give its
score and the places of its toxic words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.tables import balanced_sample, filtered, in_batches
from aerocast.llm.text import encoded, slice_hashes, word_spans

PER_LABEL = 1500  # training texts with each label
TRAIN_CHARS = 20_000  # longest text that may become a training text
BEGINNINGS = (3, 4, 5, 6, 8)  # bytes of a word's beginnings that are features beside the word
SLOTS = 1 << 18  # feature weights
CHAIN = 64  # words tagged as one sequence; a longer text is several
CLEAN_PER_TOXIC, CLEAN_CHAINS = 4, 4000  # chains without a toxic word that training takes: so many for each with one, and so many more
_ROWS = 1 << 11  # sequences tagged at a time
_TEXTS = 256  # texts tagged at a time
_PIECE = 1 << 20  # bytes of a text whose words are described at a time


def features(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots (one row per word), and the byte offsets where words start and stop."""
    slots, starts, stops, at = [], [], [], 0
    while True:
        end = min(at + _PIECE, len(data))
        while end < len(data) and data[end] not in b" \t\n\x0b\f\r":
            end += 1
        a = np.frombuffer(data, np.uint8, end - at, at)
        start, stop = word_spans(a)
        # All slices of the piece are hashed at once.
        stops_of = np.concatenate([stop, *(np.minimum(start + n, stop) for n in BEGINNINGS)])
        h = slice_hashes(a, np.tile(start, 1 + len(BEGINNINGS)), stops_of)
        slots.append((h >> np.uint64(46)).astype(np.int32).reshape(1 + len(BEGINNINGS), len(start)).T)
        starts.append(start + at), stops.append(stop + at)
        at = end
        if at >= len(data):
            return np.concatenate(slots), np.concatenate(starts), np.concatenate(stops)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # evidence of each feature slot for a toxic word
    bias: float
    steps: np.ndarray  # weight of going from one state (clean, toxic) to another
    level: float  # log odds of a toxic document without any evidence
    slope: float  # log odds per unit of evidence

    def evidence(self, slots: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[slots].sum(axis=1) + self.bias, -30, 30).astype(np.float32)

    def score(self, marginals: np.ndarray) -> float:
        """Probability that a text is toxic, given its words' probabilities."""
        return float(1 / (1 + np.exp(-np.clip(self.level + self.slope * document_evidence(marginals), -30, 30))))


def document_evidence(marginals: np.ndarray) -> float:
    """Squares keep the many tiny probabilities of a long clean text from adding up."""
    return float(np.log1p(np.square(marginals, dtype=np.float64).sum()))


def forward_backward(evidence: np.ndarray, steps: np.ndarray, transitions: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of the toxic state for each word, and expected transitions if asked for.

    Args:
        evidence: log potential of the toxic state, one column per sequence.
        steps: log potential of each transition.
    """
    n, width = evidence.shape
    toxic, go = np.exp(evidence), np.exp(steps)
    before, after = np.empty((n, 2, width), np.float32), np.ones((n, 2, width), np.float32)
    clean_now, toxic_now = np.ones(width, np.float32), toxic[0]
    for t in range(n):
        if t:
            clean_now, toxic_now = clean_now * go[0, 0] + toxic_now * go[1, 0], (clean_now * go[0, 1] + toxic_now * go[1, 1]) * toxic[t]
        total = clean_now + toxic_now
        before[t, 0] = clean_now = clean_now / total
        before[t, 1] = toxic_now = toxic_now / total
    for t in range(n - 2, -1, -1):
        c, x = after[t + 1, 0], after[t + 1, 1] * toxic[t + 1]
        a, b = go[0, 0] * c + go[0, 1] * x, go[1, 0] * c + go[1, 1] * x
        total = a + b
        after[t, 0], after[t, 1] = a / total, b / total
    joint = before * after
    marginal = joint[:, 1] / joint.sum(axis=1)
    if not transitions:
        return marginal, None
    ahead = np.stack([after[1:, 0], after[1:, 1] * toxic[1:]], axis=1)
    pair = before[:-1, :, None] * go[None, :, :, None] * ahead[:, None]
    return marginal, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def marginals(evidence: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for the words of many texts, joined one after the other."""
    chains = -(-lengths // CHAIN)
    text = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    chain = (np.cumsum(chains) - chains)[text] + inside // CHAIN
    place = inside % CHAIN
    out = np.empty(len(text), np.float32)
    bounds = np.searchsorted(chain, np.arange(0, int(chains.sum()) + _ROWS, _ROWS))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            at = (place[a:b], chain[a:b] - i * _ROWS)
            # Places behind a chain's last word hold certain clean words, which say little about it.
            table = np.full((CHAIN, int(at[1].max()) + 1), -30, np.float32)
            table[at] = evidence[a:b]
            out[a:b] = forward_backward(table, steps)[0][at]
    return out


def train(texts: list[str], toxic: list[int], rounds: int = 6, seed: int = 5) -> ToxicityModel:
    """Fit a model; without texts of both labels every score is 0 or, if all are toxic, 1.

    Where no word tells toxic texts from clean ones, nothing can be found and every score is 0. Every
    chain with a toxic word teaches the model; CLEAN_PER_TOXIC and CLEAN_CHAINS bound those without.
    """
    toxic = np.array(toxic, bool)
    model = ToxicityModel(np.zeros(SLOTS, np.float32), -4.0, np.zeros((2, 2), np.float32), -30.0, 0.0)
    if toxic.all() or not toxic.any():
        model.level = 30.0 if len(toxic) and toxic.all() else -30.0
        return model
    slots = [features(encoded(t, lower=True))[0] for t in texts]
    seen = np.zeros((2, SLOTS), np.float32)
    for s, label in zip(slots, toxic):
        seen[int(label), np.unique(s)] += 1
    rate = (seen + 0.5) / (np.array([(~toxic).sum(), toxic.sum()])[:, None] + 1)
    telling = (rate[1] > 30 * rate[0]) & (seen[1] >= max(3, 0.02 * toxic.sum()))

    # Sequences with a labelled word, and as many others from texts of both kinds.
    rng, chains, tags = np.random.default_rng(seed), [], []
    for s, label in zip(slots, toxic):
        tag = telling[s].any(axis=1) & label
        for at in range(0, len(s), CHAIN):
            chains.append(s[at : at + CHAIN]), tags.append(tag[at : at + CHAIN])
    hit = np.flatnonzero([t.any() for t in tags])
    if not len(hit):
        return model
    rest = np.setdiff1d(np.arange(len(tags)), hit)
    pick = np.concatenate([hit, rng.permutation(rest)[: CLEAN_PER_TOXIC * len(hit) + CLEAN_CHAINS]])
    # A text's last chain is mostly shorter; places behind its last word are not words.
    sizes = np.array([len(tags[i]) for i in pick])
    word = np.arange(CHAIN) < sizes[:, None]
    x, y = np.zeros((*word.shape, slots[0].shape[1]), np.int32), np.zeros(word.shape, np.float32)
    x[word], y[word] = np.concatenate([chains[i] for i in pick]), np.concatenate([tags[i] for i in pick])
    _descend(model, x, y, word, rounds, rng)

    lengths = np.array([len(s) for s in slots])
    p = marginals(np.concatenate([model.evidence(s) for s in slots]), lengths, model.steps)
    found = np.array([document_evidence(m) for m in np.split(p, np.cumsum(lengths)[:-1])])
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (~toxic).mean())
    level, slope = 0.0, 0.0
    for _ in range(3000):
        error = weight * (1 / (1 + np.exp(-(level + slope * found))) - toxic)
        level -= 0.5 * error.mean()
        slope -= 0.1 * (error * found).mean()
    model.level, model.slope = level, slope
    return model


def _descend(model: ToxicityModel, x: np.ndarray, y: np.ndarray, word: np.ndarray, rounds: int, rng: np.random.Generator) -> None:
    """AdaGrad on the likelihood of the tags, expected minus observed counts.

    Places where `word` is false count as certain clean words, as in `marginals`, and teach nothing.
    """
    squares, bias_square, step_square = np.ones(SLOTS, np.float32), 1.0, np.ones((2, 2))
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            slots, tags, real = x[order[at : at + 64]], y[order[at : at + 64]], word[order[at : at + 64]]
            evidence = np.where(real, model.evidence(slots.reshape(-1, slots.shape[2])).reshape(tags.shape), np.float32(-30))
            expected, pairs = forward_backward(evidence.T.copy(), model.steps, transitions=True)
            error = np.where(real, expected.T - tags, np.float32(0))
            gradient = np.zeros(SLOTS, np.float32)
            np.add.at(gradient, slots, np.broadcast_to(error[:, :, None], slots.shape))
            squares += gradient**2
            model.weights -= 0.5 * gradient / np.sqrt(squares)
            bias_square += error.sum() ** 2
            model.bias -= 0.3 * float(error.sum() / np.sqrt(bias_square))
            now, last = tags[:, 1:], tags[:, :-1]
            observed = np.array([[((1 - last) * (1 - now)).sum(), ((1 - last) * now).sum()], [(last * (1 - now)).sum(), (last * now).sum()]])
            gap = pairs.sum(axis=-1) - observed
            step_square += gap**2
            model.steps = np.clip(model.steps - 0.1 * gap / np.sqrt(step_square), -5, 5).astype(np.float32)


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents and `labels` (doc_id, toxic): at most about PER_LABEL texts of each label,
    none longer than TRAIN_CHARS. Of repeated labels the higher one counts; null ones are left out."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAIN_CHARS)
    chosen = balanced_sample(known, "toxic", "doc_id", PER_LABEL)
    rows = texts.join(F.broadcast(chosen), "doc_id").collect()  # some 2 * PER_LABEL labels, whatever the data's size
    rows = sorted(rows, key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows])


def tagged(texts: list[str | None], m: ToxicityModel) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text."""
    scores, spans = [], []
    for at in range(0, len(texts), _TEXTS):
        some = _tagged(texts[at : at + _TEXTS], m)
        scores += some[0]
        spans += some[1]
    return scores, spans


def _tagged(texts: list[str | None], m: ToxicityModel) -> tuple[list[float], list[list[dict]]]:
    evidence, places = [np.empty(0, np.float32)], []
    for text in texts:
        slots, start, stop = features(encoded(text, lower=True))
        evidence.append(m.evidence(slots)), places.append((start, stop))
    lengths = np.array([len(start) for start, _ in places], np.int64)
    p = marginals(np.concatenate(evidence), lengths, m.steps)
    scores, spans, at = [], [], 0
    for start, stop in places:
        own = p[at : at + len(start)]
        at += len(start)
        scores.append(m.score(own))
        hit = np.flatnonzero(own > 0.5)
        first = np.append(True, np.diff(hit) > 1)[: len(hit)]
        last = np.append(first[1:], True)[: len(hit)]
        spans.append([{"start": int(a), "stop": int(b)} for a, b in zip(start[hit[first]], stop[hit[last]])])
    return scores, spans


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1) and spans, the byte offsets of toxic words.

    Args:
        docs: `doc_id` and `text`; other columns are ignored. Null and empty texts have no spans and
            the score of a text without any evidence. Neighbouring toxic words form one span.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS weights, whatever the data's size

    def convert(columns: dict) -> dict:
        scores, spans = tagged(columns["text"], sent.value)
        return {"doc_id": columns["doc_id"], "score": scores, "spans": spans}

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, score double, spans array<struct<start:int,stop:int>>"
    return in_batches(docs.select("doc_id", "text"), schema, convert)


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose texts score below `least`."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return filtered(docs, lambda texts: [score < least for score in tagged(texts, sent.value)[0]])
