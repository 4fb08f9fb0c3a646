import random
import re

from landfall.llm.lines import remove_repeated_lines


def plain_cut(rows, size):
    """The same removal by brute force over documents in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = re.findall(r"[^\n]*\n|[^\n]+$", text or "")
        worded = [i for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x)]
        keys = [lines[i].rstrip("\n") for i in worded]
        gone = set()
        for i in range(len(keys) - size + 1):
            window = tuple(keys[i : i + size])
            if window in seen:
                gone |= set(worded[i : i + size])
            seen.add(window)
        out[doc_id] = None if text is None else ("".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_matches_brute_force(spark):
    draw = random.Random(8)
    passages = [[f"line {k}.{i} é" for i in range(7)] for k in range(5)]
    rows = []
    for doc_id in range(70):
        lines = [draw.choice(["", " ", "common line", f"own {draw.randrange(10**6)}"]) for _ in range(draw.randrange(9))]
        for _ in range(draw.randrange(3)):
            p, at = draw.choice(passages), draw.randrange(len(lines) + 1)
            lines[at:at] = p[draw.randrange(3) : 3 + draw.randrange(5)]
        rows.append((doc_id, "\n".join(lines) + draw.choice(["", "\n"])))
    rows += [(100, None), (101, ""), (102, "x\n" * 9), (103, "\n\n"), (104, rows[3][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for size in (2, 3, 5):
        got = {r.doc_id: None if r.text is None else (r.text, r.n_removed) for r in remove_repeated_lines(df, size=size).collect()}
        assert got == plain_cut(rows, size)


def longest_runs_cut(rows, size, characters):
    """Lines left when the longest copy of earlier lines is cut at every place, if it has enough text."""
    texts = [(doc_id, text.split("\n")) for doc_id, text in sorted(rows)]
    places, out = [(lines, at) for _, lines in texts for at in range(len(lines))], {}
    own = 0
    for doc_id, lines in texts:
        gone = set()
        for at in range(len(lines)):
            longest = 0
            for other, there in places[: own + at]:
                n = 0
                while at + n < len(lines) and there + n < len(other) and lines[at + n] == other[there + n]:
                    n += 1
                longest = max(longest, n)
            if longest >= size or sum(map(len, lines[at : at + longest])) >= characters:
                gone |= set(range(at, at + longest))
        own += len(lines)
        out[doc_id] = [x for i, x in enumerate(lines) if i not in gone]
    return out


def test_runs_count_by_their_text(spark):
    draw = random.Random(3)
    pool = [f"{k} " + "é" * draw.choice([1, 8, 20, 47, 48, 90]) for k in range(12)]
    rows = [(k, "\n".join(draw.choice([*pool, f"own {k}"]) for _ in range(draw.randrange(1, 7)))) for k in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for size, characters in ((3, 50), (9, 30), (4, 100)):
        cut = remove_repeated_lines(df, size=size, characters=characters).collect()
        want = longest_runs_cut(rows, size, characters)
        assert {r.doc_id: r.text.rstrip("\n") for r in cut} == {k: "\n".join(v) for k, v in want.items()}


def test_one_long_line_is_a_run(spark):
    line = "One long sentence that stands alone on its line in both texts."
    df = spark.createDataFrame([(1, line), (2, f"New\n{line}\nEnd"), (3, "New")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(df).collect()} == {1: line, 2: "New\nEnd", 3: "New"}


def test_repeated_rows_and_missing_ids(spark):
    text = "a\nb\nc\nd"
    df = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(df).collect())
    assert got == [(0, text), (5, ""), (5, ""), (9, "")]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
