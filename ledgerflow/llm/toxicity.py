"""Toxicity of whole texts by a small convolutional classifier, trained where the job runs.

A word's embedding is the sum of learned vectors for the word and for its leading letters,
both hashed, so inflected forms share what was learned. Filters of several widths slide over
the embedded text; each contributes its highest response and its fourth highest, and a
logistic layer turns those into a score. Filters are linear in the embeddings, so scoring
looks up each distinct word's responses once instead of multiplying for every position.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.token_units import row_slices
from ledgerflow.llm.words import words_of

#: Leading UTF-8 bytes of a word that have a vector of their own.
STEMS = (4, 5, 6, 7, 8)
#: Runs of scripts that are written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Which of a filter's responses count: the highest, and one that only repeated signs raise.
RANKS = (1, 4)


def scored_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case; scripts without spaces give every two neighbouring characters."""
    pairs = lambda run: f" {' '.join(run[0][i:i + 2] for i in range(max(1, len(run[0]) - 1)))} "
    return words_of(UNSPACED.sub(pairs, text.lower())) if text else []


class TextConvolution:
    """Hashed word embeddings, filters of several widths, ranked max pooling, logistic output."""

    def __init__(self, buckets: int = 1 << 15, size: int = 8, widths: tuple[int, ...] = (1, 2, 3), filters: int = 3, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.buckets, self.widths, self.filters = buckets, widths, filters
        self.embedding = rng.normal(0, 0.05, (buckets, size)).astype(np.float32)
        # one matrix for each position of each filter width
        self.taps = rng.normal(0, 0.2, (sum(widths), size, filters)).astype(np.float32)
        self.taps[:, 0] = np.abs(self.taps[:, 0]) + 0.3
        self.offset = np.zeros(len(widths) * filters, np.float32)
        self.output = np.full(len(RANKS) * len(widths) * filters, 0.1, np.float32)
        self.bias = np.float32(-2)
        self.scale, self.shift = 1.0, 0.0
        self.thresholds: dict[str, float] = {}
        self.known: dict[bytes, int] = {}
        self.responses = np.empty((0, sum(widths), filters), np.float32)

    def features(self, words: list[bytes]) -> np.ndarray:
        """Buckets of each word's leading bytes, padded with zeros, and of the whole word."""
        letters = np.array(words, f"S{max(STEMS)}").view(np.uint8).reshape(len(words), max(STEMS))
        h, found = np.full(len(words), 0xCBF29CE484222325, np.uint64), []
        for i in range(max(STEMS)):
            h = (h ^ letters[:, i]) * np.uint64(0x100000001B3)
            if i + 1 in STEMS:
                found.append(h ^ h >> np.uint64(32))
        found.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        return (np.stack(found, 1) % np.uint64(self.buckets)).astype(np.int64)

    def _tap(self, embedded: np.ndarray) -> np.ndarray:
        """Each word's response to every filter position (words x positions x filters)."""
        positions, size, filters = self.taps.shape
        return (embedded @ self.taps.transpose(1, 0, 2).reshape(size, -1)).reshape(len(embedded), positions, filters)

    def _start_from_contrasts(self, docs: list[np.ndarray], features: np.ndarray, labels: np.ndarray) -> None:
        """Set the first component of each bucket's vector to how much more often than by chance
        its words stand in texts of label 1, so that training starts from useful filters."""
        seen = np.zeros((2, self.buckets))
        for words, label in zip(docs, labels):
            seen[int(label), np.unique(features[words])] += 1
        expected = seen.sum(0) * labels.mean()
        contrast = (seen[1] - expected) / np.sqrt(expected + 1)
        self.embedding[:, 0] = np.sign(contrast) * np.log1p(np.abs(contrast)) / 3

    def _convolve(self, by_tap: np.ndarray) -> list[np.ndarray]:
        """Filter responses (positions x filters) for each width, from each word's tap responses."""
        out, tap = [], 0
        for width in self.widths:
            n = max(len(by_tap) - width + 1, 0)
            out.append(sum(by_tap[i:i + n, tap + i] for i in range(width)) if n else np.zeros((0, self.filters), np.float32))
            tap += width
        return out

    def _pool(self, by_tap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranked responses above 0 and their positions; a short text lacks some, which count 0."""
        size = len(self.widths) * self.filters
        values, places = np.zeros((len(RANKS), size), np.float32), np.full((len(RANKS), size), -1)
        for w, responses in enumerate(self._convolve(by_tap)):
            at = slice(w * self.filters, (w + 1) * self.filters)
            most = min(max(RANKS), len(responses))
            if not most:
                continue
            top = np.argpartition(responses, len(responses) - most, axis=0)[-most:]
            ranked = np.take_along_axis(responses, top, 0)
            order = np.argsort(-ranked, axis=0)
            for r, rank in enumerate(RANKS):
                if rank <= most:
                    values[r, at] = np.take_along_axis(ranked, order[rank - 1:rank], 0)[0]
                    places[r, at] = np.take_along_axis(top, order[rank - 1:rank], 0)[0]
        values = np.where(places >= 0, values + self.offset, 0)
        return np.maximum(values, 0), np.where(values > 0, places, -1)

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 4, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the log loss; gradients flow through the pooled positions only."""
        rng = np.random.default_rng(seed)
        vocabulary: dict[bytes, int] = {}
        docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in scored_words(t)], np.int64) for t in texts]
        features = self.features(list(vocabulary))
        self._start_from_contrasts(docs, features, labels)
        weight = np.where(labels == 1, (labels == 0).sum() / max(1, (labels == 1).sum()), 1.0) ** 0.5
        names = ("embedding", "taps", "offset", "output", "bias")
        first = {n: np.zeros_like(getattr(self, n)) for n in names}
        second = {n: np.zeros_like(getattr(self, n)) for n in names}
        first_tap = np.repeat(np.cumsum([0, *self.widths[:-1]]), self.filters)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for start in range(0, len(order), batch):
                part = order[start:start + batch]
                grad = {n: np.zeros_like(getattr(self, n)) for n in names[1:]}
                touched, pulls = [], []
                for d in part:
                    embedded = self.embedding[features[docs[d]]].sum(1)
                    values, places = self._pool(self._tap(embedded))
                    score = 1 / (1 + np.exp(-(values.ravel() @ self.output + self.bias)))
                    wrong = np.float32((score - labels[d]) * weight[d] / len(part))
                    grad["output"] += wrong * values.ravel()
                    grad["bias"] += wrong
                    pull = wrong * self.output.reshape(values.shape) * (places >= 0)
                    grad["offset"] += pull.sum(0)
                    for r, f in zip(*np.nonzero(places >= 0)):
                        width = self.widths[f // self.filters]
                        for i in range(width):
                            tap, at = first_tap[f] + i, places[r, f] + i
                            grad["taps"][tap, :, f % self.filters] += pull[r, f] * embedded[at]
                            touched.append(features[docs[d][at]])
                            pulls.append(pull[r, f] * self.taps[tap, :, f % self.filters])
                step += 1
                scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for n, g in grad.items():
                    first[n] = 0.9 * first[n] + 0.1 * g
                    second[n] = 0.999 * second[n] + 0.001 * g * g
                    setattr(self, n, (getattr(self, n) - scale * first[n] / (np.sqrt(second[n]) + 1e-8)).astype(np.float32))
                if touched:
                    rows, where = np.unique(np.concatenate(touched), return_inverse=True)
                    g = np.zeros((len(rows), self.embedding.shape[1]), np.float32)
                    np.add.at(g, where, np.repeat(np.array(pulls, np.float32), features.shape[1], axis=0))
                    first["embedding"][rows] = 0.9 * first["embedding"][rows] + 0.1 * g
                    second["embedding"][rows] = 0.999 * second["embedding"][rows] + 0.001 * g * g
                    self.embedding[rows] -= scale * first["embedding"][rows] / (np.sqrt(second["embedding"][rows]) + 1e-8)

    def _learn(self, new: list[bytes]) -> None:
        """Remember the responses of words not met before; the memory starts anew when full."""
        at = len(self.known)
        if at + len(new) > len(self.responses):
            grown = np.empty((2 * (at + len(new)), *self.responses.shape[1:]), np.float32)
            grown[:at] = self.responses[:at]
            self.responses = grown
        self.responses[at:at + len(new)] = self._tap(self.embedding[self.features(new)].sum(1))
        self.known.update(zip(new, range(at, at + len(new))))

    def _pooled(self, by_tap: np.ndarray) -> np.ndarray:
        """The values of _pool, without positions."""
        columns = np.full((len(by_tap) + max(RANKS), len(self.widths) * self.filters), -np.inf, np.float32)
        for w, responses in enumerate(self._convolve(by_tap)):
            columns[:len(responses), w * self.filters:(w + 1) * self.filters] = responses
        places = [len(columns) - rank for rank in RANKS]
        return np.maximum(np.partition(columns, places, axis=0)[places] + self.offset, 0)

    def raw_scores(self, texts: list[str | None], most_words: int = 500_000) -> np.ndarray:
        """The logistic layer's input for each whole text."""
        docs = [scored_words(t) for t in texts]
        if len(self.known) > most_words:
            self.known, self.responses = {}, self.responses[:0]
        new = list(set().union(*docs).difference(self.known))
        if new:
            self._learn(new)
        place = self.known.__getitem__
        pooled = [self._pooled(self.responses[np.fromiter(map(place, d), np.int64, len(d))]) for d in docs]
        return np.array([p.ravel() @ self.output for p in pooled], float) + float(self.bias)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated scores from 0 to 1; 0.7 is the overall decision line."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw_scores(texts) + self.shift, -50, 50)))

    def calibrate(self, counts: list[tuple[str | None, int, float, int]], line: float = 0.7, least: int = 30) -> None:
        """Place the best overall cut of held-back texts at `line`, then a cut for each language.

        counts holds (language, label, raw score, number of texts) rows. A language with fewer
        than `least` texts of either label keeps the overall cut.
        """
        langs, labels, raw, n = (np.array(c) for c in zip(*((lang or "", *rest) for lang, *rest in counts)))
        self.shift = float(np.log(line / (1 - line)) - self.scale * best_cut(raw, labels, n))
        self.thresholds = {}
        for lang in sorted(set(langs) - {""}):
            own = langs == lang
            if min(n[own & (labels == 1)].sum(), n[own & (labels == 0)].sum()) >= least:
                cut = self.scale * best_cut(raw[own], labels[own], n[own]) + self.shift
                self.thresholds[str(lang)] = float(1 / (1 + np.exp(-np.clip(cut, -50, 50))))

    def stored(self) -> bytes:
        self.known, self.responses = {}, self.responses[:0]
        return pickle.dumps(self)


def best_cut(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The cut between two scores with the best F1 for label 1; the middle of the widest such gap."""
    order = np.argsort(-scores, kind="stable")
    s, hits = scores[order], np.cumsum((counts * (labels == 1))[order])
    f1 = 2 * hits / (np.cumsum(counts[order]) + max(1, hits[-1]))
    after = np.append(s[1:], s[-1] - 1e-6)
    f1 = np.where(s > after, f1, -1)
    ties = np.flatnonzero(f1 == f1.max())
    i = ties[np.argmax((s - after)[ties])]
    return float((s[i] + after[i]) / 2)


def train_toxicity(rows: list[tuple[str | None, int, str | None]]) -> TextConvolution:
    """A model from (text, 1 if toxic, language) rows; every fourth row is held back to calibrate.

    The language serves to choose thresholds only. Without rows of both labels the model
    keeps its first weights and is of no use.
    """
    back = rows[3::4]
    model = fitted([r for i, r in enumerate(rows) if i % 4 != 3])
    if len({label for _, label, _ in back}) == 2:
        raw = [score for i in range(0, len(back), 500) for score in model.raw_scores([t for t, _, _ in back[i:i + 500]])]
        model.calibrate([(lang, label, score, 1) for (_, label, lang), score in zip(back, raw)])
    return model


def fitted(rows: list[tuple[str | None, int, str | None]]) -> TextConvolution:
    """A model without thresholds from (text, 1 if toxic, language) rows."""
    model, labels = TextConvolution(), np.array([label for _, label, _ in rows])
    if len(set(labels)) == 2:
        model.fit([t or "" for t, _, _ in rows], labels)
    return model


def train_on_table(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   label_col: str = "toxic", most_rows: int = 6000) -> TextConvolution:
    """A model fitted to three quarters of a bounded sample and calibrated on all other labelled documents.

    Every document is scored for that, so that only its id, language and score meet the labels.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, lang_col, label_col, most_rows)
    used = [r for i, r in enumerate(sample) if i % 4 != 3]
    model = fitted([r[1:] for r in used])
    ids = docs.sparkSession.createDataFrame([(i,) for i in {r[0] for r in used}], T.StructType([T.StructField("id", labels.schema[id_col].dataType)]))
    others = trainable(labels, id_col, label_col).join(F.broadcast(ids), "id", "left_anti")
    scored = score_toxicity(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), model)
    score = F.least("score", F.lit(1 - 1e-12))
    # the middle of a step of 1/200 on the scale of raw scores
    step = (F.floor(F.log(score / (1 - score)) * 200) + 0.5) / 200
    counts = scored.select("id", "lang", step.alias("raw")).join(others, "id").groupBy("lang", "label", "raw").agg(F.count("*").alias("n")).collect()
    if len({r["label"] for r in counts}) == 2:
        model.calibrate([tuple(r) for r in sorted(counts, key=lambda r: (r["lang"] or "", r["label"], r["raw"]))])
    return model


def trainable(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """One (id, label) row for each id that is labelled 0 or 1."""
    return (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    label_col: str = "toxic", most_rows: int = 6000, most_chars: int = 20_000) -> list[tuple]:
    """(id, text, label, language) of at most most_rows labelled texts for fitting, chosen by a hash of the id.

    Texts over most_chars characters are not sampled, which bounds the memory needed.
    """
    chosen = trainable(labels, id_col, label_col).orderBy(F.xxhash64("id"), "id").limit(most_rows)
    texts = docs.where(F.length(text_col) <= most_chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = texts.join(F.broadcast(chosen), "id").collect()
    mixed = sorted(rows, key=lambda r: (xxhash.xxh32_intdigest(str(r["id"])), r["text"]))
    return [(r["id"], r["text"], r["label"], r["lang"]) for r in mixed]


def score_toxicity(docs: DataFrame, model: TextConvolution, text_col: str = "text", lang_col: str | None = "lang",
                   line: float = 0.7) -> DataFrame:
    """docs with `score` (0 to 1) and `toxic`, which compares it with the language's threshold.

    Only the text decides the score. A language without a threshold of its own, null
    included, uses `line`. Null and empty texts are scored as texts without words. Input
    columns called score or toxic are replaced. Nothing is shuffled.
    """
    stored = docs.sparkSession.sparkContext.broadcast(model.stored())
    rows = docs.drop("score", "toxic")
    at, lang_at = rows.columns.index(text_col), rows.columns.index(lang_col) if lang_col else None
    names = [*rows.columns, "score", "toxic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(stored.value)
        for batch in batches:
            scores = [s for a, b in row_slices(batch.column(at), 1 << 21) for s in own.scores(batch.column(at)[a:b].to_pylist())]
            langs = batch.column(lang_at).to_pylist() if lang_at is not None else [None] * len(scores)
            toxic = [s >= own.thresholds.get(lang, line) for s, lang in zip(scores, langs)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(toxic, pa.bool_())], names=names)

    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    return rows.mapInArrow(run, schema)
