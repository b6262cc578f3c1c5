"""Archives, URL rules, private data and toxicity; names, keys and insults are made up for the test."""

import gzip
import hashlib
import http.client
import io
import pathlib
import random
import re

import pytest

from ledgerflow.llm import toxicity
from ledgerflow.llm.private_data import KINDS, PrivateDataModel, find_private_data, luhn, ruled_spans
from ledgerflow.llm.private_examples import labelled_sentences
from ledgerflow.llm.url_filter import judge_urls
from ledgerflow.llm.warc import coalesced, read_records, write_archives

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]")


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/\r\nX: y", long), (5, "http://b", long), (3, None, long), (None, "u", long), (7, "http://c", "short"),
            (8, "http://d", "short"), (9, "http://e", None), (10, "http://f", "\r\n\r\n" + "z" * 3000)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in read_records(index, gap=10, most=500).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        original = 5 if html == long and page != 5 else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha1(data).hexdigest(), original)
        assert r.record_type == ("revisit" if original else "response") and (r.payload is None if original else bytes(r.payload) == data)
    assert read_records(index.where("page_id = 7")).count() == 1 and read_records(index.limit(0)).count() == 0


def test_archives_are_valid_for_other_readers(spark, scratch):
    pages = [(i, f"http://site{i}.example/", f"<p>page é {i}</p>\r\n\r\n" + "x" * 1000 * (i > 3)) for i in range(6)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder=scratch).count()
    seen = {}
    for path in pathlib.Path(scratch).glob("*.warc.gz"):
        stream = gzip.open(path)
        while (version := stream.readline()):
            assert version == b"WARC/1.1\r\n"
            headers = http.client.parse_headers(stream)
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"]) and headers["WARC-Record-ID"]
            block = stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n" and headers["Content-Type"] == "application/http;msgtype=response"
            status, _, rest = block.partition(b"\r\n")
            body = io.BytesIO(rest)
            length = int(http.client.parse_headers(body)["Content-Length"])
            assert status == b"HTTP/1.1 200 OK"
            seen[headers["WARC-Target-URI"]] = body.read()
            assert len(seen[headers["WARC-Target-URI"]]) == length
    assert seen == {url: html.encode() for _, url, html in pages}


def test_neighbouring_ranges_are_read_together():
    assert list(coalesced([(0, 10), (10, 5), (40, 5), (45, 90)], 10, 50)) == [(0, 15, [(0, 10), (10, 5)]), (40, 5, [(40, 5)]), (45, 90, [(45, 90)])]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"), ("http://a.com/de/x", "a.com", "/de/x", "com/de/", "block"),
    ("http://notexample.org", "notexample.org", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None),
    ("http://casino-poker.example.net/en/5", "casino-poker.example.net", "/en/5", None, "block"),
    ("http://library.example.net/en/5", "library.example.net", "/en/5", None, "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    r = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})


def test_ruled_spans_are_those_of_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.-+ 0129()x\n", k=rng.randint(0, 60)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        checks = (lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")), lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)),
                  lambda m: 9 <= len(digits(m)) <= 15)
        want = [(m.start(), k, m.end()) for k, (p, check) in enumerate(zip(PATTERNS, checks)) for m in re.finditer(p, text) if check(m)]
        assert ruled_spans(text) == sorted(want)


def test_private_data_is_found_and_redacted(spark):
    text = "Mail é jo@ex.example.com, api_key: 9f86d081884c7d659a2feaa0c55ad015 or +1 (555) 010-9999"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_private_data(df, redact=True).collect()}
    assert [(s.kind, s.by_rule) for s in rows[1].private_spans] == [("email", True), ("secret", False), ("phone", True)]
    assert rows[1].text == "Mail é [EMAIL], api_key: [SECRET] or [PHONE]" and rows[2].text is None and rows[3].private_spans == []


def test_candidate_model_on_unseen_sentences():
    model, right, total = PrivateDataModel(), 0, 0
    for text, start, end, label in labelled_sentences(600, seed=99):
        found = any(s < end and e > start for s, k, e in model.added_spans(text, []) if KINDS[k])
        right, total = right + (found == bool(label)), total + 1
    assert right / total > 0.85


def test_every_part_of_long_and_unspaced_words_counts():
    """The insult at the end of the Japanese line and the endings are made up for the test."""
    model = toxicity.TextConvolution()
    polite, rude = ("今日はとても良い天気なので散歩に行きましょうと彼は言った" + end for end in ("。ありがとう", "。この馬鹿者"))
    assert set(toxicity.scored_words(polite)) != set(toxicity.scored_words(rude))
    assert toxicity.scored_words("a ไทย Ж") == ["a".encode(), "ไท".encode(), "ทย".encode(), "ж".encode()]
    long = [b"x" * 200 + end for end in (b"a", b"b")]
    assert (model.features(long)[0] != model.features(long)[1]).any()


def test_toxicity_learns_and_scores_whole_texts(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ba", "to", "mi", "ren", "sul") for b in ("ka", "lor", "pin", "ve", "dast")]
    def text(label):
        body = rng.choices(words, k=rng.randint(20, 300))
        for _ in range(4 * label):
            body.insert(rng.randint(0, len(body)), rng.choice(("grumblehead", "stinkface")))
        return " ".join(body)
    rows = [(text(i % 5 == 0), int(i % 5 == 0), "en") for i in range(900)]
    model = toxicity.train_toxicity(rows[:600])
    df = spark.createDataFrame([(i, t, lang, "x") for i, (t, _, lang) in enumerate(rows[600:])] + [(900, None, None, ""), (901, "", "en", "")],
                               "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(df, model).collect()}
    assert sum((got[i].score >= 0.7) == bool(y) for i, (_, y, _) in enumerate(rows[600:])) >= 290
    assert got[900].score == got[901].score < 0.7


def test_every_language_is_calibrated_on_all_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1600):
        toxic = int(i % 5 == 0)
        words = rng.choices(("bala", "tomi", "renka", "sulve", "dasto", "pinlor"), k=30) + ["stinkface"] * 4 * toxic
        rows.append((i, " ".join(words), "de" if i % 4 == 0 else "en", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    # the sample alone holds about 4 toxic German texts to calibrate on
    model = toxicity.train_on_table(table.drop("toxic"), table.select("doc_id", "toxic"), most_rows=400)
    assert set(model.thresholds) == {"de", "en"}
    scored = toxicity.score_toxicity(table.withColumnRenamed("toxic", "label"), model)
    assert scored.where("toxic = (label = 1)").count() >= 1550
