"""Near duplicates, decontamination, repeated passages and vectors against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.decontamination import contaminated_words
from ledgerflow.llm.near_documents import near_duplicate_documents, sampled_tokens, search_runs, without_near_duplicates
from ledgerflow.llm.near_vectors import near_duplicate_vectors
from ledgerflow.llm.repeated_text import repeated_passages, without_passages
from ledgerflow.llm.words import WordHashes, shingle_hashes, words_of

DOCS = "doc_id long, text string, hits string"


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(12)] + [(50, i) for i in range(60, 80)] + [(99, 98), (98, 99), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(13), 0), **dict.fromkeys([50, *range(60, 80)], 50), 98: 98, 99: 98}


@pytest.mark.parametrize("bucket_rows, block_rows", [(200, 1000), (4, 7)])
def test_near_duplicates_equal_all_pairs(spark, bucket_rows, block_rows):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(3, 200))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(f"x{rng.random()}"[:9] if rng.random() < 0.015 else w for w in words))
    rows = list(enumerate([*texts, texts[0], None, "", "!?", "Hi you", "hi, YOU"]))
    hashes = WordHashes()
    sets = [(i, set(shingle_hashes(words_of(t), hashes).tolist())) for i, t in rows]
    links = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i] if x and y and len(x & y) >= 0.8 * len(x | y)]
    assert len(links) > 30
    counts, root = Counter(i for pair in links for i in pair), roots([i for i, _ in rows], links)
    df = spark.createDataFrame([(*r, "") for r in rows], DOCS)
    got = near_duplicate_documents(df, bucket_rows=bucket_rows, block_rows=block_rows).collect()
    assert {(r.doc_id, r.class_id, r.n_links, r.kept) for r in got} == {(i, root[i], counts[i], root[i] == i) for i, _ in rows}


def test_enough_runs_find_pairs_at_the_threshold_after_all_splits():
    runs, rng = search_runs(0.8, 0.999, 3, 3), np.random.default_rng(6)
    missed = 0
    for _ in range(20):
        shared = (rng.random((10_000, runs, 9)) < 0.8)
        missed += (~(shared[..., :3].all(2) & shared[..., 3:].reshape(-1, runs, 3, 2).any(3).all(2)).any(1)).sum()
    assert missed <= 200
    # no two runs draw the same token
    assert len(set(sampled_tokens(rng.integers(0, 1 << 32, 5000, np.uint32), runs * 9).tolist())) == runs * 9


def test_one_row_of_each_class_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c"), (3, None, "d"), (4, "other words", "e"), (4, "not these", "f")]
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(r.hits for r in kept.collect()) == ["a", "d", "e", "f"]


@pytest.mark.parametrize("max_windows", [1000, 3])
def test_decontamination_equals_plain_search(spark, max_windows):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices("abcdef", k=k))) for i, k in enumerate((12, 15, 3, 10, 1, 0))] + [(7, None)]
    docs = [(0, None), (1, "")] + [
        (i, " ".join(rng.choices("abcdefgh", k=25)) + ", " + items[i % 6][1].upper() + "! z") for i in range(2, 40)]
    got = contaminated_words(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
                             max_windows=max_windows).collect()
    for r in got:
        words, hits, found = words_of(r.text), set(), set()
        for item, text in items:
            w = words_of(text)
            for window in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hits.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (r.n_words, r.hits, r["items"]) == (len(words), sorted(hits), sorted(found))
    assert len(got) == 40


def test_repeated_passages_keep_the_first(spark):
    passage = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(5, f"Mine is new.\nBefore this. {passage} And after."), (2, f"Start here.\n{passage}\nEnd of it."), (9, "Start here."), (3, None), (8, "")]
    got = sorted(repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [(r.doc_id, r.n_words, r.kept_id) for r in got] == [(5, 60, 2), (9, 2, 2)]
    assert without_passages(rows[0][1], [(got[0].start, got[0].end)]) == "Mine is new.\nBefore this.  And after."


def test_repeated_lines_go_at_any_length(spark):
    long = " ".join(f"word{i}" for i in range(25)) + "."
    rows = [(1, f"Read more\nShort one. Another here.\n{long}"), (2, "New text.\n  read MORE!\nOwn end."), (3, "Short one. But this is new."),
            (4, "Short one. Another here.\nAnother here. And something else.\nRead more\nRead more"), (5, f"Read more\nShort one. {long} Not seen.")]
    texts = dict(rows)
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start:r.end], r.n_words, r.kept_id) for r in got) == [
        (2, "read MORE!", 2, 1), (4, "Read more\nRead more", 4, 1), (4, "Short one. Another here.", 4, 1),
        (5, f"Read more\nShort one. {long}", 29, 1)]


def test_signs_around_words_hide_no_repeated_sentence(spark):
    long = [" ".join(f"{c}{i}" for i in range(12)) + "." for c in "abc"]
    noisy = " ".join(long[:2]).replace(" ", "*** ") + "%%%"  # corrupted on purpose for the test
    rows = [(1, " ".join(long)), (2, f"{noisy} New words.")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.end, r.n_words, r.kept_id) for r in got] == [(2, 0, len(noisy), 24, 1)]


@pytest.mark.parametrize("list_rows, block_rows", [(2000, 4000), (20, 15)])
def test_near_vectors_equal_all_pairs(spark, list_rows, block_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base + rng.normal(0, s, base.shape) for s in (0, 0, 0.05, 0.15, 0.25)])
    label = (np.arange(len(x)) % 30 % 3).tolist()
    unit = x / np.sqrt((x * x).sum(1))[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(label)[:, None] == np.array(label))
    np.fill_diagonal(near, False)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, x[0].tolist(), None), (905, [], 1)]
    rows = [(i, v, c) for i, (v, c) in enumerate(zip(x.tolist(), label))] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    root = roots([r[0] for r in rows], np.argwhere(near).tolist())
    counts = {**dict.fromkeys(range(900, 906), 0), **dict(enumerate(near.sum(1).tolist()))}
    got = near_duplicate_vectors(df, list_rows=list_rows, block_rows=block_rows).collect()
    assert {tuple(r) for r in got} == {(i, counts[i], root[i], root[i] == i) for i, *_ in rows}
    assert near.sum() > 60 and near_duplicate_vectors(df.limit(0)).count() == 0
