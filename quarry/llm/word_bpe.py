"""Exact BPE encoding by dynamic programming over the prefixes of each word.

For every prefix of a word exactly one token can come last in its BPE encoding. An
automaton finds all tokens that end at each position; of these, the last one is the token
that BPE would keep apart from the last token of the prefix before it. Whether two
neighbouring tokens stay apart follows from the order of merges alone, so no merge is ever
carried out. Back-pointers then give the ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import tokenizer_file

WORD_END = "</w>"
_END = "\n"  # stands for the word end: white space is never part of a word
WORDS_KEPT = 200_000  # encoded words that a task remembers

# The split pattern of vocabularies with word ends: letters, single digits, English endings
# and runs of other characters.
PATTERN = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\p{White_Space}\p{L}\p{N}]+")


def _latin_pattern() -> re.Pattern:
    """The same pattern for texts of the Latin blocks below U+0250, where it can list its characters."""
    kinds = {k: "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
    blank = "".join(re.escape(chr(c)) for c in range(0x250) if regex.match(r"\p{White_Space}", chr(c)))
    return re.compile(f"[{kinds['L']}]+|[{kinds['N']}]|'(?:s|t|re|ve|m|ll|d)|[^{blank}{kinds['L']}{kinds['N']}]+")


LATIN_PATTERN = _latin_pattern()


def _byte_characters() -> dict[int, str]:
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes lower-cased words with a BPE vocabulary whose last symbol of a word is marked."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.characters = str.maketrans({chr(b): c for b, c in _byte_characters().items()})
        self.order: dict[tuple[int, int], int] = {}    # a pair's place in the order of merges
        self.halves: dict[int, tuple[int, int, int]] = {}  # a token's place and the two it is merged from
        for place, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ids = self.vocab[left], self.vocab[right]
            self.order[ids] = place
            self.halves.setdefault(self.vocab[left + right], (place, *ids))
        self.together: dict[int, bool] = {}  # by both ids
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            form = token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) and token != WORD_END else token
            if i not in self.halves or self.apart(*self.halves[i][1:], self.halves[i][0]):
                self.automaton.add_word(form, (i, len(form)))
        self.automaton.make_automaton()
        self.words: dict[str, tuple[int, str, str]] = {}

    def apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether BPE never joins anything across the border of two tokens (before a given merge).

        Looks back in time: the younger of the two pieces at the border is undone first. A
        pair that would have merged before either piece grew further joins them.
        """
        never = len(self.order)
        left_grows = right_grows = never if before is None else before
        while True:
            place = self.order.get((left, right), never)
            if place < left_grows and place <= right_grows and place < never and place != before:
                return False
            l, r = self.halves.get(left), self.halves.get(right)
            if l is None and r is None:
                return True
            if r is None or l is not None and l[0] > r[0]:
                left_grows, left = l[0], l[2]
            else:
                right_grows, right = r[0], r[1]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word of the split text."""
        text = word.encode("utf-8").decode("latin-1").translate(self.characters) + _END
        last, starts, together = [0] * (len(text) + 1), [-1] * (len(text) + 1), self.together
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if starts[end] >= 0:
                continue  # the one last token of this prefix is known
            start = end - length
            if start:
                if starts[start] < 0:
                    continue
                pair = last[start] << 20 | token
                if pair not in together:
                    together[pair] = self.apart(last[start], token)
                if not together[pair]:
                    continue
            last[end], starts[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def _word(self, word: str) -> tuple[int, str, str]:
        if len(self.words) >= WORDS_KEPT:
            self.words.clear()
            self.together.clear()
        ids = self.encode_word(word)
        found = self.words[word] = len(ids), " ".join(map(str, ids)), " ".join(self.names[i] for i in ids)
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """The number of ids, the ids in decimal joined by spaces, and the decoded text."""
        parts = []
        for piece in self.special_pattern.split(text) if "<|" in text and self.special_pattern else [text]:
            if piece in self.special:
                parts.append((1, str(self.special[piece]), piece))
                continue
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            known, pattern = self.words, LATIN_PATTERN if not piece or max(piece) < "\u0250" else PATTERN
            parts += [known.get(w) or self._word(w) for w in pattern.findall(piece)]
        return sum(p[0] for p in parts), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def encoded(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """The input with a struct ``bpe`` of each whole text: n_tokens, ids (decimal, joined by spaces) and decoded.

    Special tokens written out in a text count as such. Null counts as empty, which has no
    ids; rows are encoded one by one, so other columns, nulls and repeated rows pass through.
    """
    @F.pandas_udf("n_tokens long, ids string, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder = word_encoder(tokenizer_json)
        return pd.DataFrame([encoder.encode(t or "") for t in texts], columns=["n_tokens", "ids", "decoded"])
    return docs.withColumn("bpe", encode(F.col(text_col)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encoded(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "bpe.n_tokens", F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"))
