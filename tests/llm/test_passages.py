import random
import re
from collections import Counter

from landfall.llm.passages import remove_repeated_passages

SIZE = 6
WORD = r"[^\x20\x09-\x0D]+"


def plain_cut(texts, size):
    """The same removal by brute force: kept words of each text."""
    split = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(x[i : i + size]) for x in split for i in range(len(x) - size + 1))
    kept = []
    for x in split:
        gone = {j for i in range(len(x) - size + 1) if seen[tuple(x[i : i + size])] > 1 for j in range(i, i + size)}
        kept.append([v for i, v in enumerate(x) if i not in gone])
    return split, kept


def corpus():
    draw = random.Random(3)
    shared = [[f"p{k}-{i}é" for i in range(9)] for k in range(4)]
    texts = []
    for _ in range(60):
        words = [f"w{draw.randrange(2000)}" for _ in range(draw.randrange(0, 40))]
        if draw.random() < 0.5:
            at = draw.randrange(len(words) + 1)
            words[at:at] = shared[draw.randrange(4)][draw.randrange(3) :]
        texts.append("".join(v + draw.choice([" ", "  ", "\n", "\t"]) for v in words))
    loop = "a a a a a a a a a b"
    long = " ".join(f"w{draw.randrange(10**6)}" for _ in range(250_000))
    return [*texts, texts[0], texts[1], None, "", "   ", loop, "x y x y x y x y", long, "one　two three"]


def test_matches_brute_force(spark):
    texts = corpus()
    rows = [(i if i != 5 else None, t, "keep") for i, t in enumerate(texts)]
    rows += [(7, texts[7], "keep")]  # a row delivered twice
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    out = remove_repeated_passages(df, size=SIZE)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed"]
    split, kept = plain_cut([r[1] for r in rows], SIZE)
    want = Counter((r[0], r[1] is None, tuple(k), len(s), len(s) - len(k)) for r, s, k in zip(rows, split, kept))
    got = Counter(
        (r.doc_id, r.text is None, tuple(re.findall(WORD, r.text or "")), r.n_words, r.n_removed) for r in out.collect()
    )
    assert got == want


def test_layout_of_kept_text(spark):
    twice = " ".join("abcdef")
    df = spark.createDataFrame([(1, f"start\n\n{twice}\nend  here\n"), (2, twice)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(df, size=SIZE).collect()}
    assert got == {1: "start\n\nend  here\n", 2: ""}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0
