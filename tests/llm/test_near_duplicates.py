import random
import re

from landfall.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def plain_groups(rows, size, percent):
    """Components by comparing all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min(doc_id, first.get(g, doc_id))
    return {(doc_id, len(s), first[g], first[g] == doc_id) for (doc_id, _), s, g in zip(rows, sets, group)}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("landfall.llm.near_duplicates.BLOCK", 16)  # several blocks in one bucket
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(30, 150))]
        for _ in range(draw.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(draw.randrange(0, 6)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[3], "one two", "ONE two", "one", "", None, " \n", "é é é é é é é"]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {tuple(r) for r in near_duplicates(df, size=4).collect()}
    assert got == plain_groups(rows, 4, 80)


def test_missing_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d e f g"), (4, "a b c d e f g"), (4, "a b c d e f g"), (2, "A B C D E F G")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (2, 2, True), (4, 2, False), (4, 2, False)
    ]


def test_ids_of_a_smaller_type(spark):
    text = " ".join(f"w{i}" for i in range(100))
    df = spark.createDataFrame([(7, text), (8, f"{text} end")], "doc_id int, text string")
    assert {r.component_id for r in near_duplicates(df).collect()} == {7}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
