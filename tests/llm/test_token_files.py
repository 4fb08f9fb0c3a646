import numpy as np
import pytest

from landfall.llm import token_files
from landfall.llm.token_coding import BLOCK_IDS, compress, decompress
from test_packing import ODD, plain_ids


@pytest.mark.parametrize(
    "n", [0, 1, 2, 100, 4095, 4096, 4097, 12293, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS + 5]
)
def test_round_trip_of_any_ids(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 1 << 16, n), draw.zipf(1.2, n) % 50_000, np.full(n, 9), np.arange(n) % 7):
        assert (decompress(compress(ids.astype(np.uint32))) == ids).all()


def test_predictions_save_space():
    phrase = np.random.default_rng(1).integers(0, 50_000, 50)
    assert len(compress(np.tile(phrase, 200).astype(np.uint32))) < 1000


def test_blocks_learn_from_each_other():
    phrase = np.random.default_rng(2).integers(0, 50_000, 1000)
    assert len(compress(np.tile(phrase, 100).astype(np.uint32))) < 10_000


def test_ids_of_large_vocabularies():
    ids = np.random.default_rng(3).integers(0, 250_000, 20_000).astype(np.uint32)
    assert (decompress(compress(ids)) == ids).all()


def test_damage_is_found():
    raw = bytearray(compress(np.arange(20_000, dtype=np.uint32) % 300))
    raw[-40] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decompress(bytes(raw))


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 2000)
    texts = [*ODD, *(f"document {k} " * (k % 40) for k in range(60))]
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (7000, "twice"), (7000, "twice")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    token_files.write_token_files(df, f"{scratch}/ids")
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    at = 0
    for row, (doc_id, _), ids in zip(got, want, plain_ids([t for _, t in want]), strict=True):
        assert (row.doc_id, row.start) == (doc_id, at)
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == [*ids, 0]
        at += len(ids) + 1


def test_empty_table(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
