"""Removal of byte passages that occur in earlier documents, by suffix sorting.

A suffix starts at every byte, far too many to sort in one place.  Suffixes are
sorted block by block instead, with the help of a difference cover chosen by
content: among the 16-byte strings within any 50 bytes, the one with the least
hash is an anchor.  So equal 50-byte strings have the same anchor at the same
distance, and the anchors alone, one for about 18 bytes, decide their order:

1. Anchors that occur in one document only are left out; nothing around them
   can repeat.
2. The text around the others goes to the block of its anchor: all suffixes
   that begin with the same 16 bytes.  A block is sorted by the bytes after the
   anchor and by those before it, which ranks the cover samples.
3. Suffixes with long common beginnings are told apart by the ranks of their
   anchor, without reading the text again.

Memory follows the number of anchors in a block, not the length of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.llm.texts import broadcast_if_small, own_prefix, mix, row_slices, schema_with, text_key, utf8, with_arrays
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

MATCH_BYTES = 50
ANCHOR_BYTES = 16
MOST_BEFORE = MATCH_BYTES - ANCHOR_BYTES  # an anchor starts at most so far behind its suffix
PIECE_BYTES = 1 << 20
PLACE_BITS = 21
SHARED_ANCHORS = 10_000_000  # sent to all tasks (8 bytes each); more are joined
SORTED_RUNS = 150_000
NO_ID = (1 << 63) - 1

RUNS = "anchor long, doc_id long, text_key long, at long, before int, bytes binary"
SPANS = "doc_id long, text_key long, first long, last long"


def pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges: whole rows up to a bounded length, or overlapping parts
    of a longer row such that every 50-byte string is whole in one."""
    for first, last in row_slices(offsets, PIECE_BYTES):
        low, high = int(offsets[first]), int(offsets[last])
        for at in range(low, max(high - MATCH_BYTES + 1, low + 1), PIECE_BYTES):
            yield at, min(at + PIECE_BYTES + MATCH_BYTES - 1, high)


def find_runs(data: np.ndarray, row_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 50-byte strings with the same anchor in a piece of text.

    Returns per run the place of its first string, the number of strings, the
    anchor's place and the anchor's hash.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < MATCH_BYTES:
        return none, none, none, none.view(np.uint64)
    eight = data.astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] << np.uint64(8 * width) | eight[width:]
    hashes = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first
    width, strings = 1, MOST_BEFORE + 1
    while width * 2 <= strings:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (strings - width)], least[strings - width:])
    places = (least & low).astype(np.int64)
    starts = np.arange(len(places))
    inside = np.ones(len(places), dtype=bool)
    for end in row_ends[row_ends < len(data)]:  # strings that reach into the next row
        inside[max(end - MATCH_BYTES + 1, 0):end] = False
    fresh = np.ones(len(places), dtype=bool)
    fresh[1:] = (places[1:] != places[:-1]) | ~inside[:-1]
    firsts = np.flatnonzero(fresh & inside)
    breaks = np.append(np.flatnonzero(fresh | ~inside), len(places))
    counts = breaks[np.searchsorted(breaks, firsts, side="right")] - firsts
    return starts[firsts], counts, places[firsts], hashes[places[firsts]]


def _anchors(batches):
    """The anchors of a batch, and whether several rows of it have them."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for low, high in pieces(offsets):
            starts, _, _, found = find_runs(data[low:high], offsets[1:][(offsets[1:] > low) & (offsets[1:] < high)] - low)
            hashes.append(found)
            rows.append(np.searchsorted(offsets, starts + low, side="right"))
        hashes, rows = np.concatenate(hashes), np.concatenate(rows)
        order = np.argsort(hashes, kind="stable")
        hashes, rows = hashes[order], rows[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        ends = np.append(starts[1:], len(hashes)) - 1
        many = rows[starts] != rows[ends] if len(starts) else np.zeros(0, bool)  # rows ascend within a hash
        yield pa.RecordBatch.from_arrays([pa.array(hashes[starts].view(np.int64)), pa.array(many)],
                                         names=["anchor", "many"])


def _runs(shared):
    """The text around each repeated anchor."""
    def cut(batches):
        repeated = shared.value if shared else None
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for low, high in pieces(offsets):
                part = data[low:high]
                starts, counts, places, anchors = find_runs(
                    part, offsets[1:][(offsets[1:] > low) & (offsets[1:] < high)] - low)
                if repeated is not None:
                    at = np.minimum(np.searchsorted(repeated, anchors), max(len(repeated) - 1, 0))
                    known = repeated[at] == anchors if len(repeated) else np.zeros(len(anchors), bool)
                    starts, counts, places, anchors = (x[known] for x in (starts, counts, places, anchors))
                if not len(starts):
                    continue
                lengths = counts + MATCH_BYTES - 1
                ends = np.append(0, np.cumsum(lengths))
                bytes_at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
                rows = np.searchsorted(offsets, starts + low, side="right") - 1
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), batch.column(0).take(taken), batch.column(2).take(taken),
                     pa.array(starts + low - offsets[rows]), pa.array((places - starts).astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(starts), [
                         None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(part[bytes_at])])],
                    names=[f.split()[0] for f in RUNS.split(", ")])
    return cut


def ranks_by_depth(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort byte strings of equal length (a matrix): their order, and how many
    bytes each has in common with the one sorted before it."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")
    ordered = strings[order]
    differs = np.ones((len(strings), strings.shape[1] + 1), dtype=bool)
    differs[1:, :-1] = ordered[1:] != ordered[:-1]
    common = differs.argmax(axis=1)
    common[0] = -1
    return order, common


def earlier_strings(ids: np.ndarray, before: np.ndarray, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which 50-byte strings of a block of runs start in a smaller document too.

    ``ids`` are document ids, ``before`` the bytes ahead of each run's anchor,
    ``data`` and ``ends`` the runs' text.  Returns runs and string numbers.
    """
    starts = np.append(0, ends[:-1])
    anchor = starts + before

    def around(step: int, width: int) -> np.ndarray:
        at = anchor[:, None] + step * np.arange(1 if step < 0 else 0, width + (step < 0))
        within = (at >= starts[:, None]) & (at < ends[:, None])
        return np.where(within, data[np.clip(at, 0, len(data) - 1)], np.uint8(0))

    right, right_common = ranks_by_depth(around(1, MATCH_BYTES))
    left, left_common = ranks_by_depth(around(-1, MOST_BEFORE))
    found_runs, found_strings = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    by_right, by_left = np.empty((2, len(ids)), dtype=np.int64)
    for distance in range(MOST_BEFORE + 1):  # from the string's start to its anchor
        number = before - distance
        runs = np.flatnonzero((number >= 0) & (starts + number + MATCH_BYTES <= ends))
        if len(runs) < 2:
            continue
        by_right[right] = np.cumsum(right_common < MATCH_BYTES - distance)
        by_left[left] = np.cumsum(left_common < distance)
        same = by_right[runs] * (len(ids) + 1) + by_left[runs]
        order = np.lexsort((ids[runs], same))
        same, ordered = same[order], runs[order]
        firsts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
        least = np.repeat(ids[ordered[firsts]], np.diff(np.append(firsts, len(same))))
        later = ordered[least < ids[ordered]]
        found_runs.append(later)
        found_strings.append(number[later])
    return np.concatenate(found_runs), np.concatenate(found_strings)


def _repeated_spans(batches):
    """Spans of bytes to remove, from runs that arrive anchor by anchor."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        anchors = batch.column(0).to_numpy()
        last = int(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))[-1]) if len(anchors) else 0
        if held and rows + last >= SORTED_RUNS and (last or held[-1].column(0)[-1].as_py() != int(anchors[0])):
            yield from _sort_block([*held, batch.slice(0, last)])
            held, rows, batch = [], 0, batch.slice(last)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield from _sort_block(held)


def _sort_block(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks()
    if not table.num_rows:
        return
    ids, keys, at, before = (table[name].to_numpy() for name in ("doc_id", "text_key", "at", "before"))
    text = table["bytes"].combine_chunks()
    text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    runs, strings = earlier_strings(ids, before.astype(np.int64), np.frombuffer(data, np.uint8)[ends[0]:ends[-1]],
                                    ends[1:] - ends[0])
    order = np.lexsort((strings, runs))
    runs, strings = runs[order], strings[order]
    parts = np.ones(len(runs) + 1, dtype=bool)
    parts[1:-1] = (runs[1:] != runs[:-1]) | (strings[1:] != strings[:-1] + 1)
    firsts, lasts = np.flatnonzero(parts[:-1]), np.flatnonzero(parts[1:])
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[runs[firsts]]), pa.array(keys[runs[firsts]]), pa.array(at[runs[firsts]] + strings[firsts]),
         pa.array(at[runs[lasts]] + strings[lasts] + MATCH_BYTES)], names=[f.split()[0] for f in SPANS.split(", ")])


def _merge(batches):
    """Join overlapping and touching spans of each document."""
    for batch in batches:
        merged = []
        for spans in batch.column(2).to_pylist():
            out: list[list[int]] = []
            for span in sorted((s["first"], s["last"]) for s in spans):
                if out and span[0] <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], span[1])
                else:
                    out.append(list(span))
            merged.append([x for span in out for x in span])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, pa.list_(pa.int64()))],
                                         names=["doc_id", "text_key", "cuts"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find bytes covered by 50-byte strings that also start in a document
    with a smaller doc_id.

    ``docs`` needs doc_id and text.  Rows with the same doc_id remove nothing
    from each other; a null doc_id counts as larger than all others.  Texts
    under 50 bytes, null ones included, have no repeated passages.

    Returns doc_id, text_key and cuts (start and end of each maximal run of
    bytes, in order) for the documents that have any.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
                         text_key(F.col("text")).alias("text_key"))
    anchors = source.select("text").mapInArrow(_anchors, "anchor long, many boolean").repartition("anchor")
    repeated = (anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.max("many").alias("many"))
                .filter("n > 1 or many").select("anchor").checkpoint())
    if repeated.count() <= SHARED_ANCHORS:
        known = np.sort(repeated.toArrow()["anchor"].to_numpy().view(np.uint64))
        runs = source.mapInArrow(_runs(docs.sparkSession.sparkContext.broadcast(known)), RUNS)
    else:
        runs = source.mapInArrow(_runs(None), RUNS).join(repeated, "anchor", "left_semi")
    spans = (runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated_spans, SPANS)
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    found = spans.mapInArrow(_merge, "doc_id long, text_key long, cuts array<long>")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))).checkpoint()


def remove_passages(docs: DataFrame) -> DataFrame:
    """Add what ``repeated_passages`` leaves of each text: kept_bytes (cuts
    may part a character), n_bytes, n_removed and n_spans.  Columns of these
    names are replaced."""
    own = own_prefix(docs)
    cuts_name = f"{own}cuts"
    cuts = repeated_passages(docs).select(F.col("doc_id").alias(f"{own}id"), F.col("text_key").alias(f"{own}key"),
                                          F.col("cuts").alias(cuts_name))
    joined = docs.withColumn(f"{own}text_key", text_key(F.col("text"))).join(
        broadcast_if_small(cuts), F.col("doc_id").eqNullSafe(F.col(f"{own}id"))
        & (F.col(f"{own}text_key") == F.col(f"{own}key")), "left").drop(f"{own}id", f"{own}key", f"{own}text_key")

    def cut(batches):
        for batch in batches:
            at = {name: i for i, name in enumerate(batch.schema.names)}
            data, offsets = utf8(batch.column(at["text"]))
            for first, last in row_slices(offsets, PIECE_BYTES):
                kept, removed, spans = [], [], []
                for row, cuts in enumerate(batch.column(at[cuts_name]).slice(first, last - first).to_pylist(), first):
                    text = data[offsets[row]:offsets[row + 1]].tobytes()
                    edges = [0, *(cuts or []), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append(len(text) - len(kept[-1]))
                    spans.append(len(cuts or []) // 2)
                part = batch.slice(first, last - first)
                yield with_arrays(part, kept_bytes=pa.array(kept, pa.binary()), n_removed=pa.array(removed, pa.int64()),
                                  n_bytes=pa.array(np.diff(offsets[first:last + 1])), n_spans=pa.array(spans, pa.int64()))

    schema = schema_with(joined, kept_bytes=T.BinaryType(), n_removed=T.LongType(), n_bytes=T.LongType(),
                         n_spans=T.LongType())
    return joined.mapInArrow(cut, schema).drop(cuts_name)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("kept_bytes", 256).alias("kept_sha256"))
