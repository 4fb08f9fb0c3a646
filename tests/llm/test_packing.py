from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from landfall.llm import packing
from landfall.llm.tokens import Encoder, tokenizer_file

ODD = [
    None, "", " ", "  two  spaces ", "a\n\n b \t c", "it's we'll 'quoted", "x　 y  z   w", "日本 語 テキスト", "é è",
    " <|endoftext|> mid<|endoftext|>", "tab\t word\r\n next", "a" * 5000, "0 1 22 333 , . !?", "\u0085 x \x1c y",
]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_equals_the_tokenizer():
    import pyarrow as pa

    ids, lengths = Encoder(tokenizer_file()).encode(pa.array([*ODD, *ODD]))
    want = plain_ids([*ODD, *ODD])
    assert lengths.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]


def test_new_words_are_encoded_in_a_row():
    import pyarrow as pa

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.strings = tokenizer, 0

        def encode_batch_fast(self, strings, **options):
            self.strings += len(strings)
            return self.tokenizer.encode_batch_fast(strings, **options)

    text = "".join(f" w{k}é  \n" if k % 7 == 0 else f" 日{k}" if k % 5 == 0 else f" new{k}" for k in range(3000))
    encoder = Encoder(tokenizer_file())
    encoder.tokenizer = counting = Counting(encoder.tokenizer)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain_ids([text])[0]
    assert counting.strings < 10


def test_every_id_once_and_little_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    draw = np.random.default_rng(1)
    topics = [[f"topic{t}word{k}" for k in range(40)] for t in range(6)]
    texts = [" ".join(draw.choice(topics[k % 6], int(draw.integers(1, 300)))) for k in range(80)] + ODD
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_related(df, window=256).collect()
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length > 0
        parts[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for doc_id, want in enumerate(plain_ids(texts)):
        got = [i for start in sorted(parts[doc_id]) for i in parts[doc_id][start]]
        assert got == [*want, 1]
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset]
        assert at & (at - 1) == 0 and at <= 256


def test_related_documents_meet_in_large_corpora(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    draw = np.random.default_rng(2)
    topics = [[f"{draw.integers(10**6)}" for _ in range(40)] for _ in range(40)]
    texts = [" ".join(draw.choice(topics[k % 40], 60)) for k in range(800)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    shards = defaultdict(lambda: defaultdict(set))
    for r in packing.pack_related(df, window=256).collect():
        shards[r.doc_id % 40][r.sequence_id >> 32].add(r.doc_id)
    together = [max(map(len, own.values())) for own in shards.values()]
    assert len({s for own in shards.values() for s in own}) > 10
    assert np.mean(together) > 15  # of 20 documents on each topic


def test_neighbours_share_terms():
    ids = np.array([1, 2, 3, 9, 4, 5, 6, 9, 1, 2, 7, 9, 4, 5, 8, 9, 10, 9], dtype=np.uint32)
    order = packing.reading_order(ids, np.array([4, 4, 4, 4, 2]), window=8, query_terms=8)
    assert order.tolist() == [0, 2, 1, 3, 4]


def test_rare_and_further_terms_do_not_hide_neighbours():
    # Documents 0 and 3 share 20 and 21; all else in them stands in one document only.
    texts = [[1, 2, 3, 4, 20, 21], [5, 6, 7, 8, 30, 31], [9, 10, 11, 12, 30, 31], [13, 14, 15, 16, 20, 21], [40], [41]]
    ids, lengths = np.concatenate(texts).astype(np.uint32), np.array([len(t) for t in texts])
    assert packing.reading_order(ids, lengths, window=12, query_terms=2).tolist()[:2] == [0, 3]
    # One term finds document 2 alone; the next one finds document 3 for the rest of the window.
    texts = [[1, 1, 1, 2], [9], [1, 1, 1], [2], [8], [7], [6]]
    ids, lengths = np.concatenate(texts).astype(np.uint32), np.array([len(t) for t in texts])
    assert packing.reading_order(ids, lengths, window=9, query_terms=1).tolist()[:3] == [0, 2, 3]


def test_empty_table(spark):
    assert packing.pack_related(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_many_empty_texts(spark):
    packed = packing.pack_related(spark.range(300_000).selectExpr("id AS doc_id", "'' AS text"))
    assert packed.agg({"length": "sum"}).first()[0] == 300_000
