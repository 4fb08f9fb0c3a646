"""Held-out accuracy of the classifiers, and the fixed rules against plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import quality, toxicity

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    again = {j for i, t in enumerate(triples) if seen[t] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, junk and insults, with labels; every third document is held out."""
    draw, texts = random.Random(9), []
    for k in range(600):
        words = [f"word{draw.randrange(400)}" for _ in range(draw.randrange(60, 200))]
        if k % 4 == 1:
            words = [v + draw.choice("|*$") for v in words]
        if k % 5 == 2:
            words[draw.randrange(50)], words[draw.randrange(50, 60)] = "Blockhead,", "nitwits"
        texts.append((k, " ".join(words), int(k % 4 != 1), int(k % 5 == 2)))
    df = spark.createDataFrame(texts, "doc_id long, text string, quality int, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality", "toxic")


def test_quality(spark, corpus):
    documents, labels = corpus
    model = quality.train(documents, labels.where("doc_id % 3 > 0"))
    rows = quality.assess_quality(documents.where("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.95 * len(rows)
    odd = [None, "", " \n\n ", "a b c a b c\na b c a b c\n\nx", "é　ü # <b>", "same\nsame\n same", "w " * 300_000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*odd, odd[3]])], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in quality.assess_quality(df, model).collect()}
    for i, text in enumerate([*odd, odd[3]]):
        assert tuple(got[i][c] for c in quality.COUNTS) == plain_counts(text)
        assert got[i].kept is False


def test_toxicity(spark, corpus):
    documents, labels = corpus
    model = toxicity.train(documents, labels.where("doc_id % 3 > 0"))
    rows = toxicity.score_toxicity(documents.where("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x" * 10**6)], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, model).collect())


def test_words_that_are_toxic_only_together(spark):
    """Made-up texts: two words stand alone in harmless ones, and each is toxic no more often than any other."""
    draw, rows = random.Random(4), []
    for k in range(4000):
        words = [f"word{draw.randrange(300)}" for _ in range(draw.randrange(20, 60))]
        kind = k % 100
        words += ["nitwits"] * (kind < 8) + ["lantern"] * (8 <= kind < 30) + ["gardener"] * (27 <= kind < 50)
        draw.shuffle(words)
        rows.append((k, " ".join(words), int(kind < 8 or 27 <= kind < 30)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = "crc32(cast(doc_id AS string)) % 4 = 0"
    model = toxicity.train(df, df.where(f"NOT {held_out}").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(df.where(held_out), model).collect()
    both = [r for r in scored if "lantern" in r.text and "gardener" in r.text]
    assert len(both) > 20 and sum(r.score >= 0.5 for r in both) >= 0.9 * len(both)
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)


def test_margins_add_up_all_pairs():
    draw = np.random.default_rng(5)
    weights, factors = draw.normal(size=9), draw.normal(size=(9, 3))
    texts = [[1, 4, 7], [], [2], [0, 3, 5, 8]]
    text = np.repeat(np.arange(4), [len(x) for x in texts])
    got, _ = toxicity.margins(0.5, weights, factors, text, np.array(sum(texts, [])), 4)
    pairs = [sum(factors[a] @ factors[b] for a, b in combinations(x, 2)) for x in texts]
    assert np.allclose(got, [0.5 + weights[x].sum() + p if x else 0.5 for x, p in zip(texts, pairs)])


def test_no_labels_and_no_documents(spark, corpus):
    documents, labels = corpus
    for module, score in ((quality, quality.assess_quality), (toxicity, toxicity.score_toxicity)):
        model = module.train(documents, labels.limit(0))
        assert score(documents, model).count() == 600
        assert score(documents.limit(0), model).count() == 0
