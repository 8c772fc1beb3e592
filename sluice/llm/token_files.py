"""Compact token-id files: canonical, length-limited Huffman codes in independent blocks.

``write_token_files`` stores tokenised documents, in id order, under a folder:

* ``codebook``: the code length of every token id that occurs.  Lengths alone
  fix the codes: ids are numbered by (length, id), as in any canonical code.
* ``blocks``: one row per block of whole documents with its file number
  ``part``, its number ``block`` in that file, the document ids, their token
  counts, the packed bits, and ``checkpoints``: the bit offset of every
  128th token.

Any block can be read on its own, and its checkpoints are decoded side by
side by table look-up.  The files lie wherever Spark can write.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import stored
from sluice.llm.word_ids import WordTable, binaries, blocks
from sluice.session import load_table, run_folder

WIDE = "<u4"  # the type of packed token ids, unless a narrower one holds them all
LONGEST_CODE = 16  # bits; also the index of the decoding table
STRIDE = 128  # tokens between checkpoints
ENCODED_WORDS = 10_000  # words encoded at a time, which bounds the tokenizer's memory
BLOCK_TOKENS = 1 << 18  # a block ends with the document that reaches this many

BLOCK_SCHEMA = "part int, block int, doc_ids array<bigint>, sizes array<bigint>, bits binary, checkpoints array<bigint>"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 where the count is 0."""
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    levels, row = [], np.empty(0, np.int64)
    for _ in range(longest):
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        row = np.concatenate((weights, packages))
        order = np.argsort(row, kind="stable")
        levels.append(order < len(weights))
        row = row[order]
    take = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), each one more than the last, shifted to its length."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    spans = 1 << (LONGEST_CODE - lengths[ids])
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[ids] = (np.cumsum(spans) - spans) >> (LONGEST_CODE - lengths[ids])
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one bit string, and the bit offset of every ``STRIDE``-th id."""
    sizes = lengths[ids]
    starts = np.cumsum(sizes) - sizes
    if not len(ids):
        return b"", starts
    room = (64 - (starts & 63) - sizes).astype(np.int64)  # bits left in the 64-bit word, negative if the code runs over
    code, word = codes[ids], starts >> 6
    head = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
    words[word[first]] = np.bitwise_or.reduceat(head, first)
    over = np.flatnonzero(room < 0)
    words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: int(starts[-1] + sizes[-1] + 7) >> 3], starts[::STRIDE]


def unpack(bits: bytes, checkpoints: np.ndarray, total: int, table: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``total`` ids of a block: all checkpoints advance together, one id at a time."""
    data = np.frombuffer(bits + b"\0\0\0", np.uint8).astype(np.uint32)
    at = np.array(checkpoints, dtype=np.int64)
    ids = np.zeros((STRIDE, len(at)), dtype=np.uint32)
    last = len(data) - 3
    for step in range(min(STRIDE, total)):
        byte = np.minimum(at >> 3, last)
        window = (data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]) >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        ids[step] = table[window]
        at += lengths[ids[step]]
    return ids.T.reshape(-1)[:total]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """The id whose code begins each possible 16-bit window."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    table = np.zeros(1 << LONGEST_CODE, dtype=np.uint32)
    filled = np.repeat(ids, 1 << (LONGEST_CODE - lengths[ids]))
    table[: len(filled)] = filled
    return table


def count_ids(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts how often each token id occurs in a task's rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for some in blocks(batch.column(0)):
                found = np.bincount(np.frombuffer(b"".join(packed.as_buffer() for packed in some if packed.is_valid), kind))
                if len(found) > len(counts):
                    counts = np.concatenate((counts, np.zeros(len(found) - len(counts), np.int64)))
                counts[: len(found)] += found
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["token", "n"])

    return count


def write_token_files(encoded: DataFrame, path: str, id_column: str = "doc_id", ids_column: str = "ids", kind: str = WIDE) -> None:
    """Write tokenised documents to ``path``; ``ids_column`` holds their ids as packed little-endian unsigned integers of the type ``kind``.

    Documents follow one another in ascending order of their ids, null ids
    first; equal ids are ordered by their tokens.  A null or empty list of
    tokens is kept as an empty document.  An empty table gives an empty folder
    of blocks.
    """
    spark = encoded.sparkSession
    tokens = stored(encoded.select(F.col(id_column).cast("long").alias("doc_id"), F.col(ids_column).alias("ids")), "tokens")
    counts = tokens.select("ids").mapInArrow(count_ids(kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # at most one row per id of the vocabulary
    totals = np.zeros(max((row.token for row in rows), default=0) + 1, dtype=np.int64)
    totals[[row.token for row in rows]] = [row.n for row in rows]
    lengths = code_lengths(totals)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "token int, length int") \
        .coalesce(1).write.parquet(os.path.join(path, "codebook"))
    codes = canonical_codes(lengths)

    def block_row(number: int, docs: list) -> pa.RecordBatch:
        sizes = [len(ids) for _, ids in docs]
        bits, checkpoints = pack(np.concatenate([ids for _, ids in docs]).astype(np.int64), codes, lengths)
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
             pa.array([[doc for doc, _ in docs]], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
             pa.array([bits], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))],
            ["part", "block", "doc_ids", "sizes", "bits", "checkpoints"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, held, number = [], 0, 0
        for batch in batches:
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(packed.as_buffer() if packed.is_valid else b"", kind)
                docs.append((doc, ids))
                held += len(ids)
                if held >= BLOCK_TOKENS or len(docs) >= BLOCK_TOKENS:
                    yield block_row(number, docs)
                    docs, held, number = [], 0, number + 1
        if docs:
            yield block_row(number, docs)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(to_blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(os.path.join(path, "blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: doc_id, ``start`` (tokens of all documents before it), n_tokens and packed ids."""
    book = spark.read.parquet(os.path.join(path, "codebook")).collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(max((row.token for row in book), default=0) + 1, dtype=np.int64)
    lengths[[row.token for row in book]] = [row.length for row in book]
    table = decoding_table(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, sizes, bits, checkpoints = (batch.column(k)[row] for k in range(5))
                sizes = np.array(sizes.as_py(), dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(bits.as_py(), checkpoints.values.to_numpy(zero_copy_only=False), int(ends[-1]), table, lengths)
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(first.as_py() + ends - sizes), pa.array(sizes), binaries(ids.astype("<u4"), ends * 4)],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(path, "blocks"))
    held = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    # one small row per block: where it begins among all tokens
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", held.alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    firsts = sizes.select("part", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("inner")).join(parts, "part") \
        .select("part", "block", (F.col("base") + F.col("inner")).alias("first"))
    return blocks.join(firsts, ["part", "block"]).select("first", "doc_ids", "sizes", "bits", "checkpoints") \
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


@functools.lru_cache(maxsize=2)
def word_table(tokenizer_file: str) -> WordTable:
    """The words that this process has encoded with a tokenizer."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_file)
    tokenizer.encode_special_tokens = True

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, sizes = [np.empty(0, np.int64)], []
        for at in range(0, len(words), ENCODED_WORDS):
            found = [encoding.ids for encoding in tokenizer.encode_batch_fast(words[at: at + ENCODED_WORDS], add_special_tokens=False)]
            sizes += map(len, found)
            flat.append(np.fromiter(chain.from_iterable(found), np.int64))
        return np.concatenate(flat), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))

    return WordTable(encode_words)


def tokenizer_encoder(spark: SparkSession, tokenizer_path: str, end_id: int | None = None, kind: str = WIDE):
    """A column function: text to packed token ids by a byte-level BPE file of the ``tokenizers`` library.

    Special tokens are neither added nor recognised in the text; ``end_id``,
    if given, is appended to every document.  ``kind`` is the type of the packed ids (see ``narrowest``).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # as large as the vocabulary

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        packed = word_table(shared.value).encode(texts, kind)
        if end_id is None:
            return packed
        end = pa.scalar(np.array(end_id, kind).tobytes(), pa.binary())
        return pc.binary_join_element_wise(packed, end, pa.scalar(b"", pa.binary()))

    return encode


def narrowest(tokenizer_path: str) -> str:
    """The narrowest type that holds all ids of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 1 << 16 else WIDE


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and locate and check-sum every document in them.

    The tokenizer defaults to the byte-level BPE in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, folder, kind = load_table(spark, tables_dir, "documents"), run_folder(spark, "token-files"), narrowest(path)
    write_token_files(docs.select("doc_id", tokenizer_encoder(spark, path, end_id, kind)(F.col("text")).alias("ids")), folder, kind=kind)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
