"""Byte-level BPE encoding and decoding by merge replay over a whole block of words.

Instead of merging one word after another, all distinct words of a block of
the corpus lie side by side.  An inverted index leads from every mergeable
token pair to the places where it stands; the merges are replayed in rank
order, and each one visits only its own places and the neighbours it touches.
The rows stay where they are: no shuffle, and a lost task only repeats its own
block.
"""

from __future__ import annotations

import base64
import functools
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.word_ids import SPLIT_BYTES, WordTable, binaries, blocks, gather
from sluice.session import load_table

# Symbols that are no tokens: the gap between two words, and a place that a merge has emptied.
GAP, EMPTY = -1, -2


class Merges:
    """The merge table of a rank file: lines of a Base64 token and its rank, which is its id.

    As in every trained vocabulary, each token's own text must encode to that
    token; merges can then never create a pair that should have come earlier.
    """

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.of_byte = np.array([ranks[bytes([value])] for value in range(256)])
        merged = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(merged), dtype=np.int64)
        self.pair_ranks = np.array([merged[pair] for pair in self.pairs.tolist()], dtype=np.int64)
        texts = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            texts[rank] = token
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_bounds = np.concatenate(([0], np.cumsum([len(token) for token in texts])))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 where the two don't merge."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[found] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[found], -1)

    def replay(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and where each word's ids begin and end."""
        data = [word.encode() for word in words]
        gaps = np.concatenate(([0], np.cumsum([len(word) + 1 for word in data], dtype=np.int64)))
        token = np.full(int(gaps[-1]) + 1, GAP, dtype=np.int64)
        inside = np.ones(len(token), bool)
        inside[gaps] = False
        token[inside] = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)

        places: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def note(ranks: np.ndarray, starts: np.ndarray) -> None:
            """Enter pairs into the index, each under the rank of its merge."""
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            ranks, starts = ranks[order], starts[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()] if len(ranks) else []
            for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
                if rank not in places:
                    places[rank] = []
                    heappush(due, rank)
                places[rank].append(starts[start:end])

        note(self.rank_of(token[:-1], token[1:]), np.arange(len(token) - 1))
        while due:
            rank = heappop(due)
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            at = at[self.rank_of(token[at], token[np.minimum(after[at], len(token) - 1)]) == rank]
            # where places overlap, as in "aaa", every other one of the run is merged
            apart = np.concatenate(([True], at[1:] != after[at[:-1]]))[:len(at)]
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(apart, number, 0))) % 2 == 0]
            right = after[at]
            beyond = after[right]
            token[at], token[right] = rank, EMPTY
            after[at], before[beyond] = beyond, at
            left = before[at]
            starts = np.concatenate((left, at))
            note(self.rank_of(token[starts], token[after[starts]]), starts)

        kept = token[token != EMPTY]
        ends = np.flatnonzero(kept == GAP)
        return kept[kept != GAP], ends - np.arange(len(ends))


@functools.lru_cache(maxsize=2)
def merges_of(rank_file: bytes) -> Merges:
    return Merges(rank_file)


@functools.lru_cache(maxsize=2)
def word_table(rank_file: bytes) -> WordTable:
    """The words that this process has encoded with a rank file."""
    return WordTable(merges_of(rank_file).replay)


def encoder(spark: SparkSession, rank_path: str):
    """A column function: text to token ids, packed as little-endian unsigned 32-bit integers.

    ``rank_path`` names a local rank file of the driver; its bytes (under a
    few MB, as large as the vocabulary) are sent to the workers once.
    """
    shared = _shared(spark, rank_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return word_table(shared.value).encode(texts)

    return encode


def decoder(spark: SparkSession, rank_path: str):
    """A column function: packed token ids back to the bytes they stand for."""
    shared = _shared(spark, rank_path)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        merges, parts = merges_of(shared.value), []
        for block in blocks(packed, SPLIT_BYTES):
            values = [value or b"" for value in block.to_pylist()]
            ids = np.frombuffer(b"".join(values), "<u4").astype(np.int64)
            data, sizes = gather(merges.text, merges.text_bounds, ids)
            ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([len(value) // 4 for value in values])]
            parts.append(binaries(data, ends))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decode


def _shared(spark: SparkSession, rank_path: str):
    with open(rank_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (packed token ids) and ``n_tokens``.

    Whole texts are encoded, without special tokens.  Null and empty texts
    have no ids; repeated rows give repeated rows; other columns are left out.
    """
    encode = encoder(docs.sparkSession, rank_path)
    encoded = docs.select(F.col(id_column), encode(F.col(text_column)).alias("ids"))
    return encoded.withColumn("n_tokens", token_count(F.col("ids")))


def token_count(packed: Column) -> Column:
    return F.floor(F.octet_length(packed) / 4)


def token_digests(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Every document's token count, and SHA-256 digests of its token ids and of the bytes they decode to.

    The rank file defaults to the multilingual one in the folder TOKENIZER_DIR.
    """
    path = rank_path or default_rank_path()
    encoded = encode_documents(load_table(spark, tables_dir, "documents"), path)
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoder(spark, path)(F.col("ids")), 256).alias("decoded_sha256"),
    )


def default_rank_path() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
