import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gamelake.llm.bpe import Transducer, decode_texts, encode_texts
from gamelake.llm.queries import decoded_token_ids
from gamelake.llm.tokens import tokenizer_path

# Made-up texts with odd white space, special-token strings, odd letters and endless words.
TEXTS = [None, "", "  ", "Plain words, plain words.", "It's 3.14, isn't it?..", "A\tB　C\r\nD ́x", "<|endoftext|> in text <|ENDOFTEXT|>",
         "Éa é İstanbul ΣΑΣ ŉ", "word " * 30_000, "nospace" * 5000, "-" * 40_000 + "'s", "éà" * 20_000, "漢字'll" * 9000,
         ".", ", .", "a.b. c", "🙂 mixed🙂text.", "Plain words, plain words."]
FILES = [tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")]
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "aab", "thein g", "é́éȩo İΣσ'sßÅ가가 ", "中文字符 12,.-'", "'slltre dmv", " \n\t x<|endoftext|>", "👩‍👩‍👧 ''--"]


@pytest.mark.parametrize("path", FILES)
def test_ids_and_texts_equal_the_tokenizers_own(path):
    coder, plain, pick = Transducer(path, long_word=300), Tokenizer.from_file(path), random.Random(1)
    texts = ["".join(pick.choices(pick.choice(ALPHABETS) + pick.choice(ALPHABETS), k=pick.choice([0, 3, 20, 20, 700]))) for _ in range(1500)]
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    ids, offsets = coder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    for own in expected:
        parts = np.split(np.array(own, np.uint32), sorted(pick.choices(range(len(own) + 1), k=3)))
        assert "".join(coder.decode(parts)) == plain.decode(own, skip_special_tokens=False)


def test_tokens_leave_before_the_word_ends():
    merges = Transducer.of(tokenizer_path()).merges
    seen = []

    def letters():
        for n in range(5000):
            seen.append(n)
            yield "thanking"[n % 8]

    tokens = merges.stream(letters())
    next(tokens)
    assert len(seen) <= 2 * merges.lookahead + 1
    assert sum(merges.length[t] for t in tokens) < 5000 == len(seen)


def test_whole_table(spark):
    rows = [(i % 15, t, "clash", i) for i, t in enumerate(TEXTS)] + [(None, "no key", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int")
    got = decode_texts(encode_texts(docs.repartition(3), tokenizer_path()), tokenizer_path()).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    own = [plain.encode(t or "", add_special_tokens=False).ids for _, t, _, _ in rows]
    wanted = [(r[0], len(ids), np.array(ids, "<u4").tobytes(), plain.decode(ids, skip_special_tokens=False)) for r, ids in zip(rows, own)]
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.n_tokens, bytes(r.ids), r.text)) for r in got)
    assert decode_texts(encode_texts(docs.limit(0), tokenizer_path()), tokenizer_path()).count() == 0


def test_digests_of_ids_and_decoded_texts(spark, tmp_path):
    texts = {i: t for i, t in enumerate(TEXTS)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(tokenizer_path())
    for row in decoded_token_ids(spark, str(tmp_path)).collect():
        ids = plain.encode(texts.pop(row.doc_id) or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert not texts
