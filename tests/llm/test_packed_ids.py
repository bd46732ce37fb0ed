import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gamelake.llm import tokens
from gamelake.llm.packed_ids import BLOCK, PackedFile, pack, read_packed_ids, unpack, write_packed_ids
from gamelake.llm.tokens import WordEncoder, tokenizer_path

# Made-up texts with odd white space, special-token strings and odd letters.
TEXTS = [None, "", "  ", "Plain words, plain words.", "It's 3.14, isn't it?..", "A\tB　C\r\nD ́x",
         "<|endoftext|> in text <|ENDOFTEXT|>", "Éa é İstanbul ΣΑΣ", "word " * 30_000, "nospace" * 5000,
         ".", ", .", "a.b. c", "🙂 mixed🙂text.", "Plain words, plain words."]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_pack_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert (unpack(packed, bits, len(ids)) == ids).all()


def test_files_hold_the_tokenizers_ids(spark, tmp_path):
    rows = [(7 * i % 15, t, "clash", i) for i, t in enumerate(TEXTS)] + [(None, "no key", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, ids int")
    path = str(tmp_path / "ids")
    write_packed_ids(docs.repartition(3), path, tokenizer_path(), 1)
    got = read_packed_ids(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer_path())
    start = 0
    for row, (key, text, *_) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (key, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("part, value", [
    ("normalizer", None), ("normalizer", {"type": "Lowercase"}), ("pre_tokenizer", {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True})])
def test_other_tokenizers_encode_whole_texts(tmp_path, part, value):
    """The same vocabulary with other folding or splitting."""
    path = tmp_path / "other.json"
    path.write_text(json.dumps(json.loads(open(tokenizer_path(), encoding="utf-8").read()) | {part: value}), encoding="utf-8")
    texts = [t or "" for t in TEXTS if len(t or "") < 100]
    ids, ends = WordEncoder(str(path)).encode(pa.array(texts))
    plain = Tokenizer.from_file(str(path))
    assert [p.tolist() for p in np.split(ids, ends[1:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_capitals_change_no_ids():
    """Made-up texts whose small letters would join an accent or make a special token."""
    texts = ["in <|ENDOFTEXT|> text", "<|StartOfText|>", "J\u030c H\u0331 T\u0308", "Y\u0353\u030aAB. J\u030c,\nW\u030a", "plain J. words"]
    ids, ends = WordEncoder(tokenizer_path()).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_path())
    assert [p.tolist() for p in np.split(ids, ends[1:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_remembered_words_keep_their_ids(monkeypatch):
    """More different words than are remembered, each of them twice."""
    monkeypatch.setattr(tokens, "CACHED_WORDS", 100)
    encoder, plain = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for first in (0, 80, 160, 240) * 2:
        text = " ".join(f"w{i:03}x{i * 7919 % 9973}" for i in range(first, first + 80))
        assert encoder.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_random_access(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c d e " * 30_000)], "doc_id long, text string")
    path = str(tmp_path / "ids")
    write_packed_ids(docs, path, tokenizer_path(), 1)
    source = PackedFile(spark.read.parquet(f"{path}/manifest").first().path)
    whole = source.ids(0, source.n_ids)
    assert source.n_ids == 150_001
    for a, b in [(0, 1), (BLOCK - 1, BLOCK + 1), (BLOCK, 2 * BLOCK), (150_000, 150_001), (5, 5)]:
        assert (source.ids(a, b) == whole[a:b]).all()


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_packed_ids(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path(), 1)
    assert read_packed_ids(spark, path).count() == 0
