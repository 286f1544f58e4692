"""Packs tokenised documents into as few training sequences of fixed length as it can.

Documents are dealt into partitions, each packed best-fit decreasing. Dual feasible
functions give a lower bound on the sequences a partition needs; where the packing meets
it, it is certified as the fewest possible. Partitions above their bound hand their partly
filled sequences to an exchange; certified ones hand in the few (at most 64) with room that
matters, or the emptiest one if their documents are too large to fill the room. What was
handed in, at most half of a partition, is dealt anew into fewer partitions and packed again,
until one holds it all.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.session import stored

CAPACITY = 1024
END_ID = 2
PARTITION = 20_000  # pieces packed together
PIECES = "piece int, start long, length long, ids_crc32 long"

# The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 50_000  # white-space characters in a row that the fast encoder's pattern can't be trusted with


@lru_cache(maxsize=2)
def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE tokenizer file, whose ids follow the order of its merges.

    Byte-level files write each byte as one printable character; printable bytes stand for
    themselves and the others follow from code point 256.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _exact_encoding(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _has_long_run(text: str) -> bool:
    """Whether ``LONG_RUN`` white-space characters follow each other: they fill a whole block of half that length."""
    block = LONG_RUN // 2
    return any(text[i:i + block].isspace() for i in range(0, len(text) - block + 1, block))


def token_ids(text: str, encoding: tiktoken.Encoding, tokenizer_json: str) -> list[int]:
    """The ids of a text of any length; the slower encoder takes those with very long white space."""
    if _has_long_run(text):
        return _exact_encoding(tokenizer_json).encode(text, add_special_tokens=False).ids
    return encoding.encode(text, allowed_special="all")


def _tokenise(tokenizer_json: str, capacity: int, end_id: int):
    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(tokenizer_json)  # once: finding it compares the whole file
        for batch in batches:
            rows, source = [], []
            for i, text in enumerate(batch["text"]):
                ids = np.array([*token_ids(text or "", encoding, tokenizer_json), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                rows += [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                source += [i] * (len(cuts) - 1)
            out = pd.DataFrame(rows, columns=["piece", "start", "length", "ids_crc32"])
            out.insert(0, "id", batch["id"].array.take(source))
            yield out
    return tokenise


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and offset, and each bin's free room; every item goes where least room is left."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            k = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            r, k = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = k, capacity - r
        room[k] = r - size
        if r > size:
            by_room[r - size].append(k)
            open_rooms |= 1 << (r - size)
    return bins, offsets, np.array(room, dtype=np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that the items need, from two families of dual feasible functions.

    The first rounds items above capacity - t up to a whole bin and ignores those below t;
    the second rounds an item to multiples of a k-th of a bin.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for t in range(1, capacity // 2 + 1):
        value = int(count[capacity - t + 1:].sum()) * capacity + int(count[t:capacity - t + 1] @ size[t:capacity - t + 1])
        best = max(best, -(-value // capacity))
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def _emptiest(bins: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The bins with most room that together hold at most half of the items, and at least one bin."""
    order = np.argsort(-room, kind="stable")
    held = np.cumsum(np.bincount(bins, minlength=len(room))[order])
    chosen = np.zeros(len(room), dtype=bool)
    chosen[order[:max(1, np.searchsorted(held, len(bins) // 2, side="right"))]] = True
    return chosen & (room > 0)


def _pack(round_no: int, capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets, room = best_fit_decreasing(lengths, capacity)
        if round_no and len(room) >= rows["sequence_id"].nunique():
            codes, _ = pd.factorize(rows["sequence_id"])
            room = capacity - np.bincount(codes, weights=lengths).astype(np.int64)
            bins, sequence, offsets = codes, rows["sequence_id"].to_numpy(), rows["offset"].to_numpy()
        else:
            sequence = (round_no << 56) + (int(rows["part"].iloc[0]) << 28) + bins
        if len(room) > fewest_bins(lengths, capacity):
            handed_in = _emptiest(bins, room)
        elif room.sum() < capacity:
            handed_in = room > capacity // 64
        else:
            handed_in = np.arange(len(room)) == np.argmax(room)
        return rows.assign(sequence_id=sequence, offset=offsets, settled=~handed_in[bins])
    return pack


def packed(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and ``end_id``. Only documents longer than ``capacity`` are
    cut, into full pieces after a first one that takes the rest. Pieces of a sequence lie
    gapless from offset 0.

    A null text is empty: its document is ``end_id`` alone. Ids may be null or repeated;
    each row is packed for itself. Texts may have any length; an empty table gives no rows.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, {PIECES}"
    pieces = stored(rows.mapInPandas(_tokenise(tokenizer_json, capacity, end_id), schema), "pieces")
    waiting = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    out, round_no, count = None, 0, pieces.count()
    while True:
        parts = max(1, -(-count // PARTITION))
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("sequence_id", F.lit(round_no)), F.lit(parts)))
        done = stored(dealt.groupBy("part").applyInPandas(
            _pack(round_no, capacity), f"{schema}, sequence_id long, offset long, part long, settled boolean"), "packed")
        waiting = done.where("not settled").drop("settled", "part")
        left = waiting.count()
        last = parts == 1 or left == 0
        settled = done if last else done.where("settled")
        out = settled if out is None else out.union(settled)
        if last:
            return out.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id",
                              "offset")
        round_no, count = round_no + 1, left


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
