"""The prefix encoder against the tokenizers library."""

import random

from tokenizers import Tokenizer

from quarry.llm import word_bpe
from quarry.llm.packing import tokenizer_file
from quarry.llm.word_bpe import WordEncoder, encoded

SPEC = "word_bpe_49k.json"
ODD = ["", " a", "aaaaaaaaaaaaaaa aaaa aaa", "'s 'll it's ΣΑΣ İstanbul \x1c x\x85y\xa0z", "<|endoftext|> A<|startoftext|>b <|x",
       "é é 日本語 🙂🙂 ½²", "x" * 3000, "<|endoftext|>", "don't!!! ...--- ====   q​q", "ǅ ẞ ﬁ", "\n\n", "a='b'c''d'"]


def test_same_as_the_library(spark, sf001, monkeypatch):
    monkeypatch.setattr(word_bpe, "WORDS_KEPT", 5000)  # also while forgetting words
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abcdeinorsthl HL'1") for _ in range(80)) for _ in range(1500)]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    encoder, exact = WordEncoder(tokenizer_file(SPEC)), Tokenizer.from_str(tokenizer_file(SPEC))
    for text in texts:
        ids = exact.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == (len(ids), " ".join(map(str, ids)), exact.decode(ids, skip_special_tokens=False)), text[:60]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "Ab ab", "y"), (1, "Ab ab", "y")], "doc_id long, text string, ids string")
    rows = encoded(docs, tokenizer_file(SPEC)).collect()
    assert [r.bpe.n_tokens for r in rows] == [0, 2, 2] and rows[0].bpe.ids == rows[0].bpe.decoded == ""
    assert [r.ids for r in rows] == ["x", "y", "y"]
    assert encoded(docs.limit(0), tokenizer_file(SPEC)).count() == 0
