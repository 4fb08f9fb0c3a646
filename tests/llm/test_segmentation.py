import itertools

import numpy as np
import pytest

from landfall.llm.segmentation import Lattice, decode, encode_best, model_file

TEXTS = [
    "a cat", "the the", "ab, c.", "Hello", "x", "é!", "日本", "a\nb", "  a ", "▁", "🦊", "it's 12", " ", "\t",
    None, "", "running over words, again and again " * 60,
]


@pytest.fixture(scope="module")
def lattice():
    return Lattice(model_file())


def all_scores(lattice, text):
    """Scores of all segmentations, by trying every set of cuts."""
    raw, out = (" " + text).encode(), []
    for cuts in itertools.product([0, 1], repeat=len(raw) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(raw)]
        parts = [lattice.pieces.get(raw[a:b]) for a, b in zip(edges, edges[1:])]
        if None not in parts:
            out.append(sum(p[0] for p in parts))
    return sorted(out, reverse=True)


def test_n_best_matches_all_segmentations(spark, lattice):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = encode_best(df, n=4).collect()
    for doc_id, text in enumerate(TEXTS[:14]):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.rank)
        want = all_scores(lattice, text)[:4]
        assert [r.rank for r in own] == list(range(1, len(want) + 1))
        assert [r.score for r in own] == pytest.approx(want)
        assert len({bytes(r.ids) for r in own}) == len(own)
        for r in own:
            ids = np.frombuffer(r.ids, "<u4")
            assert sum(lattice.pieces[lattice.bytes_of[i]][0] for i in ids) == pytest.approx(r.score)


def test_every_segmentation_decodes_to_its_text(spark):
    df = spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0])], "doc_id long, text string")
    got = decode(encode_best(df)).collect()
    assert {r.doc_id for r in got} == set(range(len(TEXTS)))
    assert all(r.text == (TEXTS[r.doc_id] or "") for r in got)
    assert sum(r.doc_id == 0 for r in got) == 6


def test_empty_table(spark):
    assert decode(encode_best(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_long_runs_of_one_character_end(lattice):
    for text in (b".", b"a", b" "):
        best = lattice.best(text * 100_000, 3)
        assert len(best) == 3
        assert all(b"".join(lattice.bytes_of[i] for i in ids) == text * 100_000 for _, ids in best)
    for text in ("." * 12, "a" * 12, " " * 12):
        assert [score for score, _ in lattice.best(f" {text}".encode(), 5)] == pytest.approx(all_scores(lattice, text)[:5])
