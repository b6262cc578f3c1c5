"""The corpus pipeline and the queries over a data folder; all documents are made up for the test."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import jobs
from ledgerflow.llm.packing import VOCABULARY
from ledgerflow.llm.token_units import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, hits string, `_` string"
LIBRARY = Tokenizer.from_file(tokenizer_file(VOCABULARY))


@pytest.fixture()
def folder(spark, scratch):
    dice = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "to", "ren", "sul", "das", "pin") for b in ("la", "mi", "ka", "ve", "tor", "ne")]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        text = " ".join(dice.choices(words, k=60) + ["stinkface"] * 8 * toxic)
        rows.append([i, text, "en", "web", len(text), -5.0, "kept", None])
        labels.append((i, int(toxic)))
    question = " ".join(dice.choices(words, k=12))
    rows[1][1] = rows[2][1]
    rows[3][1] += " " + question
    rows[4][1] += " mail joe@example.org"
    rows += [[500, None, None, None, None, None, None, None], [501, "", "en", "web", 0, None, None, None]]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_decide_and_keep_columns_with_clashing_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        left.append({r.doc_id: r for r in docs.collect()})
    assert docs.columns == [c.split()[0].strip("`") for c in DOCS.split(", ")]
    toxic = set(range(0, 400, 5))
    assert not toxic & set(left[0]) and len(left[0]) == 322
    assert len({1, 2} & set(left[1])) == 1 and 3 in left[1] and 3 not in left[2]
    assert "joe@" not in left[3][4].text and left[3][4].n_chars == len(left[3][4].text)
    assert {(r.score, r.hits) for r in left[3].values()} == {(-5.0, "kept"), (None, None)}


def test_an_empty_corpus_passes_through(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
    assert docs.count() == 0


def test_digests_and_checksums_equal_plain_python(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for p in jobs.packed_documents(spark, folder).collect():
        ids = np.array([*LIBRARY.encode(texts[p.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for r in jobs.benchmark_overlap(spark, folder).collect():
        items = "q1" if r.doc_id == 3 else ""
        assert (r.n_words, r.n_hit, r.contaminated) == (len(texts[r.doc_id].split()) + (r.doc_id == 4) * 2, 12 * (r.doc_id == 3), r.doc_id == 3)
        assert r.items_sha256 == hashlib.sha256(items.encode()).hexdigest()
    found = {r.doc_id: r for r in jobs.private_document_data(spark, folder).collect()}
    start = texts[4].index("joe@")
    assert found[4].n_email == 1 and found[4].base_sha256 == hashlib.sha256(f"email:{start}:{len(texts[4])}".encode()).hexdigest()
    held = {r.doc_id: r.held_out for r in jobs.document_toxicity(spark, folder).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
