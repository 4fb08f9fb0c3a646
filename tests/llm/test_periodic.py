"""Runs by suffix trees against every stretch and period tried out."""

import random
import re

import numpy as np
import pytest

from landfall.llm.periodic import Extensions, collapse_runs, describe_runs, runs_of


def plain_runs(words, shortest=6, exponent=4):
    """All runs by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, exponent * period):
                found.setdefault((start, end), period)  # the smallest period of the stretch
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in gone]


def odd_texts():
    draw = random.Random(5)
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "a\n" * 4000, "x " + "b c " * 4 + "b d", "b c " * 3 + "b"]
    for size in (2, 3):
        texts += [" ".join(draw.choices("abc"[:size], k=draw.randrange(60))) for _ in range(150)]
    for _ in range(60):
        piece = draw.choices(["w", "é", "ü" * 9, "日本", "."], k=draw.randrange(1, 12))
        texts.append("  head \t " + " ".join(piece * draw.randrange(1, 9)) + "\n tail " + " ".join(piece[:2] * 7))
    texts.append(" ".join(f"w{i % 700}" for i in range(5000)))
    texts.append(" ".join(f"w{i}" for i in range(5000)))
    return texts


def test_runs_and_cut_texts_match_brute_force(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(odd_texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, runs long").repartition(3)
    result = collapse_runs(df)
    assert result.columns == ["doc_id", "text", "source", "n_words", "n_removed", "runs"]
    n_found = 0
    for row in result.collect():
        text = rows[row.doc_id][1]
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = plain_runs(words)
        n_found += len(runs)
        assert [tuple(r) for r in row.runs] == runs
        assert re.findall(r"[^ \t-\r]+", row.text or "") == collapsed(words, runs)
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(collapsed(words, runs)))
        assert (row.text is None) == (text is None)
        if not runs:
            assert row.text == text
    assert n_found > 100


@pytest.mark.parametrize(("shortest", "exponent"), [(2, 2), (3, 2), (9, 3)])
def test_other_limits(spark, shortest, exponent):
    texts = [t for t in odd_texts() if t and len(t) < 500]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in collapse_runs(df, shortest=shortest, exponent=exponent).collect():
        assert [tuple(r) for r in row.runs] == plain_runs(texts[row.doc_id].split(), shortest, exponent)


def test_common_extensions():
    codes = [90, *np.random.default_rng(1).integers(0, 2, 70).tolist(), 91]
    same = Extensions(codes)
    pairs = [(a, b) for a in range(72) for b in range(72) if a != b]
    got = same(np.array([a for a, _ in pairs]), np.array([b for _, b in pairs]))
    for (a, b), n in zip(pairs, got, strict=True):
        assert codes[a : a + n] == codes[b : b + n]
        assert max(a, b) + n == 72 or codes[a + n] != codes[b + n]


def test_texts_without_runs_have_no_longest_one(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, None), (3, "a b " * 9)], "doc_id long, text string")
    rows = {r.doc_id: r for r in describe_runs(df).collect()}
    assert rows[1][1:6] == rows[2][1:6] == (0, None, None, None, None)
    assert rows[3][1:6] == (1, 0, 18, 2, 9000)
    assert describe_runs(df.limit(0)).count() == 0


def test_unique_ends_are_no_runs():
    assert runs_of(np.array([7, 1, 1, 1, 1, 1, 1, 8]), 6, 4).tolist() == [[1, 6, 1]]
