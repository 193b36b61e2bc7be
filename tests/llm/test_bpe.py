"""Encoding and decoding against the tokenizers library."""

import os

import numpy as np
from tokenizers import Tokenizer

from conftest import data_dir
from reelframe.llm import bpe
from rows import docs_table

TEXTS = ["The Cat's 12 don't!! ###*** I'LL", None, "", "  ", "ΑΣ Σ ΑΣΑ", "İstanbul ÉCOLE é", "a\x1cb\x85c d",
         "<|endoftext|>hi<|startoftext|> <|other|>", "x" * 3000, "word, word. " * 2000, "日本語 가각 🙂🙂"]


def check(spark, df):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE_FILE))
    rows = bpe.decode_tokens(bpe.encode_texts(df)).collect()
    for row in rows:
        wanted = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == wanted, row.text[:80]
        assert row.decoded == library.decode(wanted, skip_special_tokens=False)
    return rows


def test_odd_texts(spark):
    df = docs_table(spark, TEXTS + [TEXTS[0]], extra={"token_ids": "old", "decoded": 1, "ids": 2})
    assert len(check(spark, df)) == len(TEXTS) + 1


def test_real_texts(spark):
    assert check(spark, spark.read.parquet(data_dir("sf0.001") + "/documents.parquet"))


def test_forgetting_words_changes_nothing(monkeypatch):
    encoder = bpe.load_encoder()
    texts = [" ".join(f"word{i * k % 97}" for i in range(50)) for k in range(20)]
    wanted = [encoder.encode(t) for t in texts]
    monkeypatch.setattr(bpe, "MOST_CACHED_WORDS", 7)
    assert [encoder.encode(t) for t in texts] == wanted


def test_empty_table(spark):
    assert bpe.decode_tokens(bpe.encode_texts(docs_table(spark, []))).count() == 0
