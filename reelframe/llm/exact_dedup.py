"""Exact deduplication of texts by composable polynomial fingerprints.

The fingerprint of a text is a polynomial in a fixed base modulo two primes,
over its bytes without white space.  It is composed from the hashes of short
chunks: the hash of two joined parts is the first plus the second shifted by
the length of the first.  Thousands of chunks are hashed in one matrix product,
and a huge text is read a slice at a time.

Texts with equal fingerprints are then compared chunk by chunk: of every chunk
number within a fingerprint the smallest and the largest chunk must be equal.
Both are running aggregates, so thousands of copies shrink to one row per task
before the shuffle and no group has to fit into one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texts import IS_SPACE, SPACES, keep_rows, text_key, utf8
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_120_048_829, 982_451_653)
CHUNK_BYTES = 512
SLICE_CHUNKS = 4096
COMPARED_BYTES = 16_384

PRINT_SCHEMA = ("doc_id long, text_key long, n_chars long, n_bytes long, fingerprint long, "
                "text_sha256 string")


def _power_table(base: int, prime: int, count: int) -> np.ndarray:
    table = [1]
    for _ in range(count - 1):
        table.append(table[-1] * base % prime)
    return np.array(table, dtype=np.uint64)


IN_CHUNK = np.stack([_power_table(b, p, CHUNK_BYTES) for b, p in zip(BASES, PRIMES)], axis=1)
# Exact in doubles: 2**8 byte values, primes below 2**31 and 2**9 bytes make sums below 2**48.
IN_CHUNK_DOUBLE = IN_CHUNK.astype(np.float64)
CHUNK_SHIFT = [_power_table(pow(b, CHUNK_BYTES, p), p, SLICE_CHUNKS) for b, p in zip(BASES, PRIMES)]


def chunk_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of consecutive chunks of ``data``, one column per prime."""
    chunks = -(-len(data) // CHUNK_BYTES)
    padded = np.zeros(chunks * CHUNK_BYTES, dtype=np.float64)
    padded[:len(data)] = data
    padded[:len(data)] += 1
    return (padded.reshape(chunks, CHUNK_BYTES) @ IN_CHUNK_DOUBLE).astype(np.uint64)


def join_hashes(first: tuple[int, int], first_length: int, second: tuple[int, int]) -> tuple[int, int]:
    """The hash of two joined parts from the parts' hashes."""
    return tuple((a + b * pow(base, first_length, prime)) % prime
                 for a, b, base, prime in zip(first, second, BASES, PRIMES))


def fingerprint(data: np.ndarray) -> int:
    """The 62-bit fingerprint of a text's bytes, a bounded slice at a time."""
    total, step = (0, 0), CHUNK_BYTES * SLICE_CHUNKS
    for at in range(0, len(data), step):
        hashes = chunk_hashes(data[at:at + step])
        part = tuple(int((hashes[:, i] % np.uint64(prime) * CHUNK_SHIFT[i][:len(hashes)]
                          % np.uint64(prime)).sum()) % prime for i, prime in enumerate(PRIMES))
        total = join_hashes(total, at, part)
    return total[0] << 31 | total[1]


def _prints(batches):
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        rows = []
        for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
            digest, kept, chars = hashlib.sha256(), [], 0
            for at in range(low, high, CHUNK_BYTES * SLICE_CHUNKS):
                part = data[at:min(at + CHUNK_BYTES * SLICE_CHUNKS, high)]
                chars += int(np.count_nonzero((part & 0xC0) != 0x80))  # bytes that start a code point
                kept.append(part[~IS_SPACE[part]])
                digest.update(kept[-1])
            solid = kept[0] if len(kept) == 1 else np.concatenate([np.zeros(0, np.uint8), *kept])
            rows.append((chars, len(solid), fingerprint(solid), digest.hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), *map(pa.array, columns, kinds)],
            names=[f.split()[0] for f in PRINT_SCHEMA.split(", ")])


def unequal_fingerprints(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints shared by texts that differ, found by comparing chunks."""
    shared = prints.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    suspects = (prints.select("doc_id", "text_key", "fingerprint", "n_bytes")
                .join(shared, "fingerprint", "left_semi").distinct())
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "text")
    solid = F.encode(F.translate(F.coalesce("text", F.lit("")), SPACES, ""), "UTF-8")
    solid = suspects.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
                          ).select("fingerprint", "n_bytes", solid.alias("solid"))
    starts = F.sequence(F.lit(1), F.greatest(F.col("n_bytes"), F.lit(1)).cast("int"), F.lit(COMPARED_BYTES))
    chunks = solid.select("fingerprint", "n_bytes", F.posexplode(F.transform(
        starts, lambda at: F.substring(F.col("solid"), at, F.lit(COMPARED_BYTES)))).alias("at", "chunk"))
    return (chunks.groupBy("fingerprint", "at")
            .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"),
                 F.min("n_bytes").alias("shortest"), F.max("n_bytes").alias("longest"))
            .filter("least != most or shortest != longest").select("fingerprint").distinct())


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without white space.

    ``docs`` needs doc_id and text.  Of a group the row with the most code
    points in its original text stays, then the one with the smallest doc_id
    (null after all others); of rows alike in both, exactly one.  Null texts
    count as empty, and all empty texts are one group.

    Returns one row per row of ``docs``: doc_id, text_key, keep_id,
    group_size, kept, text_sha256.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         text_key(F.col("text")).alias("text_key"))
    prints = (source.mapInArrow(_prints, PRINT_SCHEMA)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    mixed = unequal_fingerprints(source, prints).checkpoint()
    keyed = prints.withColumn("part", F.lit(None).cast("string"))
    if not mixed.isEmpty():  # the digest parts unequal texts that share a fingerprint
        keyed = prints.join(mixed.withColumn("mixed", F.lit(True)), "fingerprint", "left").withColumn(
            "part", F.when(F.col("mixed"), F.col("text_sha256"))).drop("mixed").checkpoint()
    # The smallest of (-code points, id is null, id, row) stays.
    order = F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"),
                     F.col("doc_id").alias("id"), F.col("row").alias("row"))
    groups = (keyed.groupBy("fingerprint", "part")
              .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
              .filter("group_size > 1").checkpoint())
    groups = groups.select(F.col("fingerprint").alias("group_print"), F.col("part").alias("group_part"),
                           "first", "group_size")
    found = keyed.join(groups, (F.col("fingerprint") == F.col("group_print"))
                       & F.col("part").eqNullSafe(F.col("group_part")), "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay of ``exact_groups``, with all their columns.

    Of rows that repeat both id and text one stays, whatever their other
    columns hold.
    """
    return keep_rows(docs, exact_groups(docs))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return exact_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
