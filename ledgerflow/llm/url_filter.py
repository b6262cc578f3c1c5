"""URL filtering: explicit host and path rules first, then a model of URL spelling.

The model is a logistic regression on hashed character n-grams of host and path. It is
trained where the job starts, from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Rules as "host/path" with their verdicts.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

#: What unwanted pages promise, and what they offer.
PROMISES = ("free", "cheap", "best", "hot", "fast", "easy", "bonus", "instant", "lucky", "discount", "secret")
OFFERS = ("casino", "poker", "jackpot", "slots", "betting", "viagra", "diet", "loans", "cash", "cams", "porn", "escorts", "dating", "ads",
          "clicks", "followers", "replica", "warez", "keygen", "prizes")
#: Names of people and places, and topics, that ordinary hosts are named for.
NAMES = ("hamilton", "leicester", "anderson", "northfield", "thompson", "winterthur", "rotterdam", "heatherton", "kingston", "bernstein", "montreal",
         "whitby", "oshima", "valencia", "sheridan", "tillman", "ashton", "reedley", "edinburgh", "hansen", "athens", "bristol")
TOPICS = ("news", "library", "weather", "museum", "recipes", "science", "gardening", "history", "university", "school", "music", "travel",
          "football", "theatre", "hospital", "bakery", "chess", "railway", "climate", "poetry", "forum", "journal")


def labelled_urls(promises: Sequence[str] = PROMISES, offers: Sequence[str] = OFFERS, names: Sequence[str] = NAMES,
                  topics: Sequence[str] = TOPICS) -> list[tuple[str, int]]:
    """A small training table built from word lists; 1 marks an unwanted URL.

    Unwanted hosts pair a promise with an offer, ordinary ones a name with a topic; either word
    also stands alone. Both kinds get the same prefixes, endings and paths, so only words tell
    them apart.
    """
    shapes = ("https://www.{}.example.com/en/{}.html", "http://m.{}.example.net/{}", "https://{}.example.org/fr/{}/")
    hosts = [(host, label) for label, first, second in ((1, promises, offers), (0, names, topics))
             for host in [*first, *second, *(f"{a}-{b}" for a in first for b in second), *(f"{b}-{a}" for a in first for b in second)]]
    return [(shapes[i % 3].format(host, 1000 + 37 * i % 9000), label) for i, (host, label) in enumerate(hosts)]


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, ASCII letters in lower case; else empty."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    host = F.regexp_extract(after, r"(?s)\A([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    return F.coalesce(F.regexp_extract(after, r"(?s)\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host (or a subdomain of the rule's host) and path, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # longer rules are asked first
        rule_host, _, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def ngram_buckets(host: str, path: str, buckets: int, sizes: tuple[int, ...] = (3, 4, 5)) -> np.ndarray:
    """Distinct hashed character n-grams; those of host and path never share a meaning."""
    grams = {f"{kind}{text[i:i + n]}" for kind, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for n in sizes for i in range(max(1, len(text) - n + 1))}
    return np.fromiter((xxhash.xxh32_intdigest(g.encode("utf-8", "replace")) % buckets for g in grams), np.int64, len(grams))


def train_url_model(labelled: Sequence[tuple[str, str, int]], buckets: int = 1 << 20, epochs: int = 100, rate: float = 50.0,
                    decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on (host, path, label) rows.

    Gradient descent on the mean loss of all rows, so that steps don't grow with the table; each URL's features are scaled to length 1.
    """
    rows = [ngram_buckets(h, p, buckets) for h, p, _ in labelled]
    labels = np.array([y for *_, y in labelled], float)
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    scale = 1 / np.sqrt([len(r) for r in rows])
    weights, bias = np.zeros(buckets), 0.0
    for _ in range(epochs):
        score = np.bincount(owner, weights[flat], len(rows)) * scale + bias
        wrong = labels - 1 / (1 + np.exp(-score))
        weights += rate * (np.bincount(flat, (wrong * scale)[owner], buckets) / len(rows) - decay * weights)
        bias += wrong.mean()
    return weights, bias


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES,
               labelled: Sequence[tuple[str, int]] | None = None, threshold: float = 0.8, buckets: int = 1 << 20) -> DataFrame:
    """pages with host, path, rule, score and verdict (allow or block) for every URL.

    The longest rule that fits decides; where none fits, a URL is blocked when the model's
    score reaches threshold. labelled holds (url, 1 if unwanted) rows, by default
    labelled_urls(); it is held in memory, so keep it small. A null URL or one without ://
    has an empty host and path, and the model judges those too. Columns of the input that
    share a result's name are replaced. Nothing is shuffled.
    """
    spark = pages.sparkSession
    urls = spark.createDataFrame(list(labelled or labelled_urls()), "url string, label int")
    rows = urls.select(host_of(F.col("url")), path_of(F.col("url")), "label").collect()
    model = spark.sparkContext.broadcast(train_url_model([tuple(r) for r in rows], buckets))

    @pandas_udf("double")
    def unwanted(host: pd.Series, path: pd.Series) -> pd.Series:
        weights, bias = model.value
        grams = [ngram_buckets(h, p, buckets) for h, p in zip(host, path)]
        score = np.array([weights[g].sum() / np.sqrt(len(g)) for g in grams]) + bias
        return pd.Series(1 / (1 + np.exp(-score)))

    parts = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    rule, verdict = _matching_rule(F.col("host"), F.col("path"), rules)
    scored = parts.withColumns({"rule": rule, "score": unwanted("host", "path")})
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(verdict, by_model))
