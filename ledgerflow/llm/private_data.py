"""Personal data and secrets in texts.

Four kinds have exact rules: email addresses, IPv4 addresses, payment cards and international
phone numbers. Further kinds have none, so generous patterns propose overlapping candidates,
boosted trees judge each by its format and the words around it, and a threshold calibrated
for its kind decides. Found spans can be replaced by their kind's name.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerflow.llm.boosting import BoostedTrees
from ledgerflow.llm.private_examples import labelled_sentences

#: Kinds in the order in which spans with the same start are listed.
RULED = ("email", "ip", "card", "phone")
JUDGED = ("secret", "contact", "identity", "account")
KINDS = RULED + JUDGED

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Generous patterns for the judged kinds.
CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+"),
    "contact": re.compile(r"(?<![0-9A-Za-z+.])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,6}){1,4}(?![0-9])"),
    "identity": re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9A-Za-z-])"),
    "account": re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"),
}
#: Words before or after a candidate that speak for or against its kinds.
CUES = tuple(re.compile(p, re.IGNORECASE) for p in (
    r"token|secret|passw|api.?key|access|bearer|credential|private", r"phone|tel\b|tel\.|call|fax|mobile|reach|contact",
    r"ssn|social|tax|passport|national|\bid\b", r"iban|account|bank|transfer|pay", r"commit|sha|checksum|file|etag|hash|md5",
    r"order|invoice|version|page|isbn|part|ref|sku|serial|model|flight|from|in\b"))
ANY_SIGN = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def ruled_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the kinds with exact rules, sorted.

    Matches of one kind don't overlap and are the leftmost; one that fails its kind's check
    is dropped and not tried in a shorter form. The time is linear in the text's length.
    """
    found = []
    at = text.find("@")
    free = 0  # an address starts after the one before it
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append((start, 0, m.end()))
            free = m.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidate_features(text: str, start: int, end: int, kind: int) -> list[float]:
    """Format and context of a candidate; long candidates are described by their first 200 characters."""
    value = text[start:min(end, start + 200)]
    n, counts = len(value), Counter(value)
    digits, upper = sum(map(str.isdigit, value)), sum(map(str.isupper, value))
    letters = sum(map(str.isalpha, value))
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    before, after = text[max(0, start - 28):start], text[end:end + 12]
    return [kind, end - start, digits / n, letters / n, upper / n, entropy, len(counts) / n, sum(c in " -./()_" for c in value),
            value.count("-"), all(c in "0123456789abcdefABCDEF" for c in value), value[0] == "(", value[0] == "0",
            before[-1:] in ("\"", "'", "=", ":"), *(bool(c.search(before)) for c in CUES), *(bool(c.search(after)) for c in CUES[:4])]


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything that might be of a judged kind; spans overlap."""
    return [(m.start(), len(RULED) + k, m.end()) for k, kind in enumerate(JUDGED) for m in CANDIDATES[kind].finditer(text)
            if ANY_SIGN.search(m[0])]


class PrivateDataModel:
    """Boosted trees over candidates, with a threshold for each judged kind."""

    def __init__(self, precision: float = 0.95, examples: list[tuple[str, int, int, int]] | None = None):
        rows, labels = [], []
        for text, start, end, label in examples or labelled_sentences():
            for s, kind, e in candidates(text):
                if s < end and e > start:
                    rows.append(candidate_features(text, s, e, kind))
                    labels.append(label)
        x, y = np.array(rows, float), np.array(labels)
        back = np.arange(len(x)) % 3 == 2
        self.trees = BoostedTrees().fit(x[~back], y[~back])
        margins, held = self.trees.margins(x[back]), y[back]
        self.thresholds = {}
        for kind in range(len(RULED), len(KINDS)):
            own = x[back][:, 0] == kind
            self.thresholds[kind] = lowest_cut(margins[own], held[own], precision)

    def added_spans(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Judged spans that overlap neither the taken ones nor each other; surer candidates go first."""
        found = candidates(text)
        if not found:
            return []
        margins = self.trees.margins(np.array([candidate_features(text, s, e, k) for s, k, e in found], float))
        sure = sorted((-m, c) for m, c in zip(margins, found) if m >= self.thresholds[c[1]])
        kept: list[tuple[int, int, int]] = []
        used = np.zeros(len(text), bool) if len(sure) + len(taken) > 50 else None
        for s, _, e in taken if used is not None else ():
            used[s:e] = True
        for _, (s, k, e) in sure:
            if used is not None:
                free = not used[s:e].any()
                used[s:e] = True if free else used[s:e]
            else:
                free = all(e <= a or s >= b for a, _, b in taken + kept)
            if free:
                kept.append((s, k, e))
        return sorted(kept)


def lowest_cut(margins: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest margin from which the held-back candidates reach a precision; above all if none does."""
    order = np.argsort(-margins, kind="stable")
    reached = np.flatnonzero(np.cumsum(labels[order]) / np.arange(1, len(order) + 1) >= precision)
    return float(margins[order[reached[-1]]]) if len(reached) else math.inf


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType()), T.StructField("by_rule", T.BooleanType())]))


def find_private_data(docs: DataFrame, text_col: str = "text", redact: bool = False, model: PrivateDataModel | None = None) -> DataFrame:
    """docs with `private_spans`: kind, start, end (code points, end exclusive) and by_rule.

    Spans are sorted by start, then by kind in the order of KINDS. Those found by rule always
    stay; the model adds others that overlap none of them. With redact, the text column holds
    the text with every span replaced by its kind in brackets; overlapping spans are replaced
    together and named for the first. Null texts stay null and have no spans. An input column
    called private_spans is replaced. Nothing is shuffled.
    """
    rows = docs.drop("private_spans")
    stored = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model or PrivateDataModel()))
    at, names = rows.columns.index(text_col), [*rows.columns, "private_spans"]
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(stored.value)
        for batch in batches:
            columns, spans, texts = list(batch.columns), [], []
            for value in batch.column(at):
                text = value.as_py()
                found = []
                if text and ANY_SIGN.search(text):
                    ruled = ruled_spans(text)
                    found = sorted([(*s, True) for s in ruled] + [(*s, False) for s in own.added_spans(text, ruled)])
                spans.append([{"kind": KINDS[k], "start": s, "end": e, "by_rule": r} for s, k, e, r in found])
                texts.append(redacted(text, found) if redact and found else text)
            if redact:
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, span_type)], names=names)

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("private_spans", SPANS)]))


def redacted(text: str, spans: list[tuple]) -> str:
    """A text with (start, kind number, end, ...) spans replaced by the names of their kinds."""
    out, at = [], 0
    for start, kind, end, *_ in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
