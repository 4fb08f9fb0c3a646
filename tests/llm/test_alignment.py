"""Aligned tokens against a plain walk over the bytes of each text."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm.alignment import align_tokens, link_counts, run_token_alignment
from landfall.llm.sparse import Rows

TEXTS = [
    None, "", " ", "   ", "\n", "a", "Hello, world! It's fine.", "two  spaces\n\nand  lines \n x", "tab\tand\r\nreturn\n",
    "été à la plage: où ça?\nÉcole ", "日本語のテキスト、です。", "<s> </s> <|endoftext|> <0x41>", "nbsp here   there",
    "a ▁ sign", "=" * 700, "a" * 900, "1234567890 12,5% (x)[y]{z}", "don't we'll I'M\n'quoted'", "😀 emoji 😀😀‍", "x\x00y",
    "\nline first", "ends with space ", " wide　space ", "é combining", "same same same same",
]


@pytest.fixture(scope="module")
def plain():
    """Groups of ids and links of a text, without parts, tables or matrices."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def align(text):
        if not text:
            return []
        whole = f" {text}"
        encoded = first.encode(whole, add_special_tokens=False)
        ids = encoded.ids, second.encode(text)
        ends_a, at = [], 0
        table = {c: b for b, c in byte_names().items()}
        for i in ids[0]:
            at += len([table[c] for c in first.id_to_token(i)])
            ends_a.append(at)
        spelled, ends_b = b"", []
        for i in ids[1]:
            name = second.id_to_piece(i)
            spelled += bytes([int(name[1:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()
            ends_b.append(len(spelled))
        if spelled != whole.encode():
            return []
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append([[i for i, e in zip(own, ends) if start < e <= end] for own, ends in zip(ids, (ends_a, ends_b))])
            start = end
        return groups

    return align


def byte_names():
    """The character that stands for each byte in a byte-level vocabulary."""
    names, extra = {}, 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            names[b] = chr(b)
        else:
            names[b], extra = chr(256 + extra), extra + 1
    return names


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_alignment_matches_a_plain_walk(spark, plain):
    texts = TEXTS + ["\n".join(t or "" for t in TEXTS), " ".join(t or "" for t in TEXTS if t != "a ▁ sign")]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    result = align_tokens(df.repartition(2))
    assert result.columns == ["doc_id", "text", "n_a", "n_b", "n_groups", "n_overlaps", "groups", "links"]
    for row in result.collect():
        groups = plain(texts[row.doc_id])
        assert row.groups == written(groups), texts[row.doc_id]
        n_a, n_b = (sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_a, row.n_b, row.n_groups) == (n_a, n_b, len(groups))
        assert row.n_overlaps == n_a + n_b - len(groups)
        links = Counter((a, b) for g in groups for a in g[0] for b in g[1])
        assert {(link.a, link.b): link.n for link in row.links} == links


def test_counts_cover_the_corpus(spark, plain, scratch):
    texts = [*TEXTS, TEXTS[6], "Hello there, Hello", "fine worlds", None]
    rows = [(i % 26, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    links = [Counter((a, b) for g in plain(t) for a in g[0] for b in g[1]) for t in texts]
    count = Counter(pair for own in links for pair in own)
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    want = sorted(
        (doc_id, sum(own.values()), sum(n for p, n in own.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in own.items()))
        for (doc_id, _), own in zip(rows, links, strict=True)
    )
    result = run_token_alignment(spark, scratch)
    assert sorted(tuple(r) for r in result.select("doc_id", "n_links", "n_best", "count_sum").collect()) == want


def test_empty_table(spark):
    none = align_tokens(spark.createDataFrame([], "doc_id long, text string"))
    assert none.count() == link_counts(none).count() == 0


def test_products_of_sparse_rows():
    draw = np.random.default_rng(3)
    for shape in ((1, 1, 1), (7, 5, 9), (3, 40, 2), (4, 0, 4)):
        left, right = draw.integers(0, 3, shape[:2]), draw.integers(0, 3, shape[1:])
        rows = [Rows.of(*np.nonzero(m), *m.shape, m[np.nonzero(m)]) for m in (left, right)]
        product = rows[0].times(rows[1])
        dense = np.zeros((shape[0], shape[2]), dtype=int)
        dense[product.row_of(), product.columns] = product.values
        assert (dense == left @ right).all()
        turned = rows[1].transposed()
        assert (turned.columns == np.nonzero(right.T)[1]).all()
