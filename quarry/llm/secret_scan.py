"""Finds secrets in texts: fixed patterns, and a linear-chain conditional random field.

The field tags every token as the begin of a secret, inside one or outside, from its shape,
the neighbouring words and features of the whole text. It learns from what the patterns
find, and from made-up values of the usual layouts that stand between ordinary words, where
nothing but their own shape tells them. Other windows show tokens that merely resemble secrets. So
it also finds those that no pattern names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_n_per_group

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGN = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+")

WITH_SECRETS, WITHOUT = 400, 200  # texts that the field is fitted on, at most
SIDE = 7                            # tokens on each side in a window for fitting
LONG = 16                           # characters from which a word is shown as a counterexample
WORDS = 1024                        # hashed neighbouring words
BEGIN, INSIDE, OUTSIDE = range(3)
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Alphabet, fixed start and length of made-up secrets; 0 stands for the length of the secret that they come from.
LAYOUTS = [(_ALPHABET, "", 0), (_ALPHABET, "pk_test_", 24), (_ALPHABET + "+/", "", 40), (_ALPHABET, "", 20),
           (_ALPHABET[26:], "", 32), (_ALPHABET[:26] + _ALPHABET[52:], "", 24), (_ALPHABET + "_-", "key-", 32)]
_NEAR = (-2, -1, 1)
_OWN, _FILE = 160, 4
_SIZE = _OWN + len(_NEAR) * WORDS + _FILE


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of what the patterns match, by start and kind; ends are exclusive."""
    found = []
    if _KEYWORD.search(text):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def _own_features(token: str) -> tuple[int, int, int]:
    """The token's characters and length together, how often letters and digits alternate, and whether it is hex."""
    size = min(7, (len(token) - 1).bit_length())
    if token.isalpha() and token[1:].islower():  # an ordinary word
        classes, changes, count = 2 + 4 * token[0].isupper(), int(token[0].isupper()), len(token)
    else:
        kinds = ["d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else "s" for c in token]
        classes = sum(bit for bit, k in zip((1, 2, 4, 8), "dlus") if k in kinds)
        changes, count = sum(a != b for a, b in zip(kinds, kinds[1:])), len(kinds)
    return classes * 8 + size, 128 + min(15, 16 * changes // count), 144 + 8 * (not token.strip("0123456789abcdef")) + size


def _word(token: str) -> int:
    return crc32(token.lower().encode()) % WORDS


def _file_feature(tokens_with_digits: int, tokens: int) -> int:
    """How common digits are in the whole text, in four steps."""
    share = tokens_with_digits / max(tokens, 1)
    return _SIZE - _FILE + (share > 0) + (share > 0.02) + (share > 0.1)


def _features(tokens: list[str], at: int, file: int, neighbours: bool) -> list[int]:
    near = [_OWN + k * WORDS + _word(tokens[at + d]) for k, d in enumerate(_NEAR) if 0 <= at + d < len(tokens)]
    return [*_own_features(tokens[at]), *([file, *near] if neighbours else [])]


def _respelt(secret: str, layout: int = 0) -> str:
    """A made-up value in one of ``LAYOUTS``, always the same for a secret."""
    alphabet, start, size = LAYOUTS[layout]
    return start + "".join(alphabet[crc32(f"{secret}{i}".encode()) % len(alphabet)] for i in range(size or len(secret)))


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows around found secrets, around other tokens with digits, and in the middle of a text."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            places = [(m.start(), m.end()) for m in _TOKEN.finditer(text or "")]
            tokens = [text[a:b] for a, b in places]
            tags = np.full(len(tokens), OUTSIDE)
            starts = np.array([a for a, _ in places])
            for _, _, end, value in pattern_spans(text or ""):
                first = int(np.searchsorted(starts, value, "right")) - 1
                tags[first:int(np.searchsorted(starts, end))] = INSIDE
                tags[first] = BEGIN
            digits = [i for i, t in enumerate(tokens) if _DIGIT.search(t)]
            secret = np.flatnonzero(tags == BEGIN).tolist()
            others = [i for i in digits if tags[i] == OUTSIDE]
            long_ = [i for i, t in enumerate(tokens) if len(t) >= LONG and tags[i] == OUTSIDE]
            file = _file_feature(len(digits), len(tokens))
            other_spelling = [_respelt(t) if tag != OUTSIDE else t for t, tag in zip(tokens, tags)]
            for at in secret[:4] + others[:4] + long_[:4] + ([len(tokens) // 2] if tokens else []):
                span = range(max(0, at - SIDE), min(len(tokens), at + SIDE + 1))
                for shown in (tokens, other_spelling) if tags[at] != OUTSIDE else (tokens,):
                    for neighbours in (True, False):
                        rows.append(([int(tags[i]) for i in span], [_features(shown, i, file, neighbours) for i in span]))
            for k, at in enumerate(secret[:4]):
                for layout in range(len(LAYOUTS)):
                    place = (k * len(LAYOUTS) + layout + 1) * len(tokens) // (4 * len(LAYOUTS) + 1)
                    span = range(max(0, place - SIDE), min(len(tokens), place + SIDE + 1))
                    if (tags[span.start:span.stop] == OUTSIDE).all():
                        shown = [*tokens[:place], _respelt(tokens[at], layout), *tokens[place + 1:]]
                        rows.append(([BEGIN if i == place else OUTSIDE for i in span],
                                     [_features(shown, i, file, True) for i in span]))
        yield pd.DataFrame(rows, columns=["tags", "features"])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_field(tags: list, features: list, steps: int = 120, rate: float = 0.1, decay: float = 1e-4):
    """Weights per feature and tag, and scores of neighbouring tags, by maximum likelihood with Adam steps.

    All windows run forward and backward together; shorter ones are padded.
    """
    weights, moves = np.zeros((_SIZE + 1, 3)), np.zeros((3, 3))
    weights[:_SIZE - _FILE, OUTSIDE] = 0.01
    if not len(tags):
        weights[:, OUTSIDE] = 1
        return weights[:_SIZE], moves
    length, width = max(map(len, tags)), max(len(f) for w in features for f in w)
    count = len(tags)
    gold, real = np.full((count, length), OUTSIDE), np.zeros((count, length))
    ids = np.full((count, length, width), _SIZE)
    for i, (t, w) in enumerate(zip(tags, features)):
        gold[i, :len(t)], real[i, :len(t)] = t, 1
        for j, f in enumerate(w):
            ids[i, j, :len(f)] = f
    truth = np.eye(3)[gold] * real[:, :, None]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, moves)]
    for step in range(1, steps + 1):
        emission = weights[ids].sum(axis=2)
        ahead, behind = np.zeros_like(emission), np.zeros_like(emission)
        ahead[:, 0] = emission[:, 0]
        for j in range(1, length):
            ahead[:, j] = emission[:, j] + _log_sum(ahead[:, j - 1, :, None] + moves, 1)
            k = length - 1 - j
            behind[:, k] = _log_sum(moves + (emission[:, k + 1] + behind[:, k + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        double = np.exp(ahead[:, :-1, :, None] + moves + (emission + behind)[:, 1:, None, :] - total[:, None, None, None])
        error = (single - truth) / count
        slope = np.column_stack([np.bincount(ids.ravel(), np.repeat(error[:, :, t].ravel(), width), _SIZE + 1)
                                 for t in range(3)])
        slope[_SIZE] = 0
        pairs = np.einsum("nja,njb->ab", truth[:, :-1], truth[:, 1:])
        move_slope = ((double * real[:, 1:, None, None]).sum(axis=(0, 1)) - pairs) / count
        for p, g, (m, v) in zip((weights, moves), (slope + decay * weights, move_slope + decay * moves), state):
            m += 0.1 * (g - m)
            v += 0.01 * (g ** 2 - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        weights[_SIZE] = 0
    return weights[:_SIZE], moves


class Tagger:
    """Viterbi decoding of whole texts; the scores of each distinct token are computed once."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, kept: int = 500_000):
        self.weights, self.moves, self.kept = weights, moves, kept
        self.near = [weights[_OWN + k * WORDS:_OWN + (k + 1) * WORDS] for k in range(len(_NEAR))]
        self.certain = 2 * float(moves.max() - moves.min())
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.table = np.zeros((1024, 5))  # own scores, hashed word, whether it has digits

    def _code(self, token: str) -> int:
        code = self.codes[token] = len(self.codes)
        if code == len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        own = self.weights[list(_own_features(token))].sum(axis=0)
        self.table[code] = *own, _word(token), _DIGIT.search(token) is not None
        return code

    def scores(self, tokens: list[str]) -> np.ndarray:
        if len(self.codes) > self.kept:
            self._forget()
        known = self.codes
        codes = np.array([known[t] if t in known else self._code(t) for t in tokens], dtype=int)
        rows = self.table[codes]
        scores, words = rows[:, :3].copy(), rows[:, 3].astype(int)
        for d, near in zip(_NEAR, self.near):
            if d < 0:
                scores[-d:] += near[words[:d]]
            else:
                scores[:-d] += near[words[d:]]
        return scores + self.weights[_file_feature(int(rows[:, 4].sum()), len(tokens))]

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence.

        Where "outside" leads by more than two moves between tags could ever gain, every best
        sequence has it; only the tokens between such places need the step-by-step search.
        """
        out = np.full(len(scores), OUTSIDE)
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) <= self.certain)
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if not len(run):
                continue
            first, last = int(run[0]), int(run[-1])
            best = scores[first] + (self.moves[OUTSIDE] if first else 0)
            back = []
            for i in range(first + 1, last + 1):
                step = best[:, None] + self.moves
                back.append(step.argmax(axis=0))
                best = step.max(axis=0) + scores[i]
            tag = int((best + (self.moves[:, OUTSIDE] if last + 1 < len(scores) else 0)).argmax())
            for i in range(last, first - 1, -1):
                out[i] = tag
                tag = int(back[i - first - 1][tag]) if i > first else tag
        return out

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each tagged secret."""
        tags = self.tags(self.scores(_TOKEN.findall(text)))
        if (tags == OUTSIDE).all():
            return []
        places, found = [m.span() for m in _TOKEN.finditer(text)], []
        for i in np.flatnonzero(tags != OUTSIDE):
            if tags[i] == INSIDE and i and tags[i - 1] != OUTSIDE:
                found[-1] = found[-1][0], places[i][1]
            else:
                found.append(places[i])
        return found


def fitted_field(docs: DataFrame, text_col: str = "text"):
    """A field fitted on at most 400 distinct texts in which a pattern may match and 200 others, picked by hash."""
    text = F.col(text_col)
    likely = F.coalesce(text.rlike(f"(?i:{ASSIGN.replace('+)', '{8})')})|AKIA[A-Z0-9]{{12}}|[0-9a-f]{{32}}"), F.lit(False))
    hashes = docs.select(F.xxhash64(text).alias("hash"), likely.alias("likely")).distinct()
    chosen = top_n_per_group(hashes, "likely", F.col("hash"), WITH_SECRETS).where(F.col("likely") | (F.col("rank") <= WITHOUT))
    texts = (docs.select(F.xxhash64(text).alias("hash"), text.alias("text")).join(F.broadcast(chosen), "hash")
             .groupBy("hash").agg(F.min("text").alias("text")))
    windows = texts.mapInPandas(_windows, "tags array<int>, features array<array<int>>").toPandas()
    return fit_field(list(windows["tags"]), list(windows["features"]))


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, n_assign, n_access, n_hex, patterns and spans.

    ``patterns`` lists what the patterns match as kind:start:end in code points, by start and
    kind; ``spans`` adds, as kind ``tagged``, what only the field finds. Null counts as
    empty; rows are scanned one by one and other columns ignored.
    """
    weights, moves = fitted_field(docs, text_col)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, patterns string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        tagger, rows = Tagger(weights, moves), []
        for text in texts:
            found = [s[:3] for s in pattern_spans(text or "")]
            extra = [(a, len(KINDS), b) for a, b in tagger.spans(text or "")
                     if not any(a < end and start < b for start, _, end in found)]
            named = [",".join(f"{(*KINDS, 'tagged')[kind]}:{start}:{end}" for start, kind, end in spans)
                     for spans in (found, sorted(found + extra))]
            rows.append((*[sum(kind == k for _, kind, _ in found) for k in range(3)], *named))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "patterns", "spans"])
    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("found")).select(id_col, "found.*")


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scanned(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("patterns", 256).alias("base_sha256"), "spans")
