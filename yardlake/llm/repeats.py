"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is ``min_bytes`` bytes of one text, and its anchor (minimizer) is the minimum hash of its
byte n-grams. Equal windows have equal anchors, so texts are split into overlapping segments of
consecutive windows that share an anchor, and sharding by anchor co-locates all copies of a window.
Within a shard, a window is repeated if its suffix has a common prefix of at least ``min_bytes``
with an adjacent suffix in the suffix array.

Segments are pruned before sharding. A segment whose anchor occurs once cannot contain a repeat.
Duplicate segments, identified by a 128-bit digest, are repeated in full: one representative is
kept, and is sorted only if other segments with its anchor must be compared against it. Segments of
an anchor that is still skewed are split recursively with longer n-grams, up to the window size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from yardlake.llm import ragged, tasks
from yardlake.llm.spill_queue import SpillQueue, SpillWorkspace, with_previous_row
from yardlake.llm.suffix_sort import sort_suffixes
from yardlake.operators.joins import broadcast_if_small, salted_join
from yardlake.storage.scratch import shared_folder, stored

_SPANS = "array<struct<start: long, end: long>>"
_SEGMENTS = "array<struct<start: long, end: long, anchor: long, sightings: long, digest: binary>>"
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class PhraseLimits:
    """Maximum ``words`` and ``n_bytes`` for a repeated span to be exempt from removal."""

    words: int
    n_bytes: int

    def fits(self, data: np.ndarray) -> bool:
        return len(data) <= self.n_bytes and len(data.tobytes().split()) <= self.words


@dataclass(frozen=True)
class RepeatRemover:
    """Removes repeated substrings of at least ``min_bytes``. Other fields only affect performance.

    Each shard holds about ``shard_bytes`` of segments, and each of its queues buffers
    ``memory_bytes`` before spilling to the shared checkpoint directory. An anchor with more than
    ``anchor_segments`` distinct segments is treated as skewed.
    """

    min_bytes: int = 400
    shard_bytes: int = 3 << 20
    memory_bytes: int = 16 << 20
    anchor_segments: int = 192

    def remove(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        whole_characters: bool = False,
        spared: PhraseLimits | None = None,
    ) -> DataFrame:
        """Add or replace ``removed`` (maximal UTF-8 byte spans) and ``kept`` (remaining bytes).

        A byte is removed if it lies in a window that also occurs elsewhere, in the same text or
        another, so no copy is retained. ``whole_characters`` widens spans to character boundaries.
        Null texts are treated as empty, duplicate rows count as repeats, and ids may be null.
        Maximal spans within the ``spared`` limits are not removed.
        """
        doc_key = F.struct(
            F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
        )
        texts = docs.select(doc_key, F.col(text_column).cast("binary")).toDF(
            "owner", "data"
        )
        spans = self._repeated_spans(texts, slack=self.min_bytes // 2)
        spans_by_doc = spans.groupBy("owner").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        remove_spans_udf = tasks.batched_udf(
            docs.sparkSession,
            lambda rows: _remove_spans(*rows.flatten(), whole_characters, spared),
            f"struct<removed: {_SPANS}, kept: binary>",
        )
        passthrough_columns = docs.drop("removed", "kept").columns
        return (
            docs.select(doc_key.alias("owner"), F.struct("*").alias("row"))
            .join(broadcast_if_small(stored(spans_by_doc)), "owner", "left")
            .withColumn(
                "result", remove_spans_udf(F.struct(F.col("row")[text_column], "spans"))
            )
            .select(
                *(F.col("row")[name].alias(name) for name in passthrough_columns),
                "result.*",
            )
        )

    def _repeated_spans(self, texts: DataFrame, slack: int) -> DataFrame:
        """Find repeated, possibly overlapping spans for each ``owner``.

        Anchors are computed from n-grams ``slack`` bytes shorter than a window.
        """
        spark = texts.sparkSession
        segment_udf = tasks.batched_udf(
            spark, lambda data: _segment_texts(data, self.min_bytes, slack), _SEGMENTS
        )
        segmented = texts.select("owner", segment_udf("data").alias("segments"))
        segments = stored(segmented.select("owner", F.inline("segments")))
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings")
        )
        repeated_anchors = broadcast_if_small(
            stored(anchor_counts.filter("sightings > 1").select("anchor"))
        )
        candidates = stored(
            segments.join(repeated_anchors, "anchor", "left_semi").drop("sightings")
        )
        distinct = stored(
            candidates.groupBy("anchor", "digest")
            .agg(
                F.expr("count(*) AS copies"),
                F.expr("min(struct(owner, start, `end`)) AS one"),
            )
            .select("anchor", "digest", "copies", "one.*")
        )

        repeats = distinct.filter("copies > 1").selectExpr(
            "digest", "0L", "`end` - start"
        )
        agg_exprs = F.expr("count(*) AS size"), F.expr("min(copies) AS fewest")
        anchor_stats = distinct.groupBy("anchor").agg(*agg_exprs).filter("fewest = 1")
        unresolved = stored(
            _fetch_segment_bytes(
                texts, salted_join(distinct, anchor_stats, "anchor", ["digest"])
            )
        )
        is_skewed = F.col("size") > self.anchor_segments
        if slack and not unresolved.filter(is_skewed).isEmpty():
            skewed_segments = unresolved.filter(is_skewed).selectExpr(
                "digest AS owner", "data"
            )
            repeats = repeats.union(self._repeated_spans(skewed_segments, slack // 16))
            unresolved = unresolved.filter(~is_skewed)
        repeats = repeats.union(stored(self._search_shards(unresolved)))
        # All windows in a segment overlap, so the repeated ones merge into a single span.
        repeats_by_digest = repeats.toDF("digest", "low", "high").groupBy("digest")
        merged_spans = stored(
            repeats_by_digest.agg(
                F.min("low").alias("low"), F.max("high").alias("high")
            )
        )
        # Both sides are plain scans, so AQE can split partitions skewed by a hot segment.
        return candidates.join(merged_spans, "digest").selectExpr(
            "owner", "start + low AS start", "start + high AS `end`"
        )

    def _search_shards(self, segments: DataFrame) -> DataFrame:
        spark = segments.sparkSession
        total_bytes = segments.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        n_shards = tasks.choose_partition_count(spark, total_bytes, self.shard_bytes)
        spill_dir = shared_folder(spark)

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with SpillWorkspace(spill_dir, self.memory_bytes) as workspace:
                yield from _find_repeats_in_shard(batches, self.min_bytes, workspace)

        n_tasks = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return (
            segments.selectExpr(
                f"pmod(hash(anchor), {n_shards}) AS shard", "digest", "data"
            )
            .repartitionById(n_tasks, "shard")
            .groupBy("shard")
            .applyInArrow(search_shard, "digest binary, start long, end long")
        )


def _segment_texts(texts: pa.Array, window: int, slack: int) -> pa.Array:
    """Split each text into segments. ``sightings`` exceeds 1 if the anchor recurs nearby in it."""
    data, offsets = ragged.to_bytes(texts)
    runs = [np.zeros((4, 0), np.int64)]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        for chunk_start in range(start, end - window + 1, _WINDOWS_PER_BATCH):
            chunk = data[
                chunk_start : min(chunk_start + _WINDOWS_PER_BATCH + window - 1, end)
            ]
            runs.append(_find_anchor_runs(chunk, chunk_start, window, slack))
    run_starts, run_ends, anchors, anchor_counts = np.hstack(runs)

    # Periodic text has one anchor throughout. Capping the length makes most segments duplicates.
    max_windows = min(2 * (slack + 1), window)
    n_segments = -((run_starts - run_ends) // max_windows)
    run_ids = np.repeat(np.arange(len(run_starts)), n_segments)
    starts = ragged.concat_ranges(run_starts, n_segments, max_windows)
    ends = np.minimum(starts + max_windows, run_ends[run_ids]) + window - 1
    buffer = data.data
    digests = [
        xxh3_128_digest(buffer[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return _group_spans_by_text(
        offsets,
        starts,
        ends,
        anchor=anchors[run_ids],
        sightings=anchor_counts[run_ids],
        digest=pa.array(digests, pa.binary()),
    )


def _find_anchor_runs(
    data: np.ndarray, offset: int, window: int, slack: int
) -> np.ndarray:
    """Return the start, exclusive end, anchor and anchor count of each same-anchor window run."""
    hashes = data.astype(np.uint64) * np.uint64(_HASH_BASE)
    for step in _doubling_shifts(window - slack):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 2**64)) + hashes[step:]
        )
    anchors = hashes = hashes.view(np.int64)
    for step in _doubling_shifts(slack + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    bounds = np.append(ragged.run_start_mask(anchors), True).nonzero()[0]
    anchors = anchors[bounds[:-1]]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    anchor_counts = candidate_hashes.searchsorted(
        anchors, "right"
    ) - candidate_hashes.searchsorted(anchors)
    return np.array([offset + bounds[:-1], offset + bounds[1:], anchors, anchor_counts])


def _doubling_shifts(width: int) -> list[int]:
    """Return the doubling shifts that grow a rolling aggregate from 1 to ``width`` elements."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _fetch_segment_bytes(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Attach each segment's bytes, joining each text once regardless of its segment count."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deduplicate_rows(batches):
            data, offsets = ragged.to_bytes(batch["data"])
            requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            base = np.repeat(offsets[:-1], batch["wanted"].value_lengths())
            spans = zip(
                base + requested["start"].to_numpy(), base + requested["end"].to_numpy()
            )
            content = pa.array(
                [data[start:end].tobytes() for start, end in spans], pa.binary()
            )
            yield requested.drop_columns(["start", "end"]).append_column(
                "data", content
            )

    fields = F.struct("anchor", "size", "digest", "start", "end")
    segments_by_owner = stored(
        segments.groupBy("owner").agg(F.collect_list(fields).alias("wanted"))
    )
    source_texts = texts.join(broadcast_if_small(segments_by_owner), "owner").drop(
        "owner"
    )
    schema = "anchor long, size long, digest binary, data binary"
    return tasks.map_partitions(source_texts, slice_segments, schema)


def _deduplicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by the digest of their first requested segment.

    Each segment is requested from a single owner, so rows that share one are duplicates.
    """
    seen = set()
    for batch in batches:
        digests = pc.list_element(batch["wanted"], 0).field("digest").to_pylist()
        unseen = {
            digest: index for index, digest in enumerate(digests) if digest not in seen
        }
        seen.update(unseen)
        if unseen:
            yield batch.take(list(unseen.values()))


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, workspace: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each segment that are covered by repeated windows."""
    segment_index = SpillQueue(workspace)
    repeat_positions = SpillQueue(workspace)

    def encode_chunks() -> Iterator[np.ndarray]:
        n_symbols = 0
        for batch in batches:
            for sub_batch in tasks.blocks(batch, workspace.block_bytes // 8):
                data, offsets = ragged.to_bytes(sub_batch["data"])
                bounds = n_symbols + offsets + np.arange(len(offsets))
                segment_index.push(
                    key=bounds[:-1], end=bounds[1:] - 1, digest=sub_batch["digest"]
                )
                yield np.insert(data.astype(np.int32) + 1, offsets[1:], 0)
                n_symbols = bounds[-1]

    for block in with_previous_row(sort_suffixes(encode_chunks(), workspace)):
        matches = np.append(False, block["lcp"].to_numpy()[1:] >= window)
        repeat_positions.push(
            key=block["position"].to_numpy()[matches | np.roll(matches, -1)]
        )

    for block in segment_index.drain():
        for segments in tasks.blocks(block, workspace.block_bytes // 64):
            starts = segments["key"].to_numpy()
            repeat_batches = repeat_positions.drain(through=segments["end"][-1].as_py())
            span_starts = np.concatenate(
                [starts[:0], *(rows["key"] for rows in repeat_batches)]
            )
            span_starts, span_ends = _merged(span_starts, span_starts + window)
            segment_ids = starts.searchsorted(span_starts, "right") - 1
            spans = {
                "start": span_starts - starts[segment_ids],
                "end": span_ends - starts[segment_ids],
            }
            yield pa.record_batch(
                {"digest": segments["digest"].take(segment_ids), **spans}
            )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def _remove_spans(
    texts: pa.Array,
    spans: pa.Array,
    whole_characters: bool,
    spared: PhraseLimits | None,
) -> pa.Array:
    data, offsets = ragged.to_bytes(texts)
    # Insert a separator byte after each text so spans from adjacent texts are not merged.
    data, offsets = np.insert(data, offsets[1:], 0), offsets + np.arange(len(offsets))
    base = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0))
    starts, ends = (base + bound.to_numpy() for bound in spans.flatten().flatten())
    if spared:
        starts, ends = _merged(starts, ends)
        is_exempt = np.array(
            [spared.fits(data[start:end]) for start, end in zip(starts, ends)], bool
        )
        starts, ends = starts[~is_exempt], ends[~is_exempt]
    for _ in range(3 if whole_characters else 0):
        starts -= data[starts] >> 6 == 0b10
        ends += data[ends] >> 6 == 0b10
    starts, ends = _merged(starts, ends)
    removed_indices = ragged.concat_ranges(starts, ends - starts)
    kept_offsets = (
        offsets - removed_indices.searchsorted(offsets) - np.arange(len(offsets))
    )
    kept = ragged.from_bytes(
        np.delete(data, np.append(removed_indices, offsets[1:] - 1)), kept_offsets
    )
    removed = _group_spans_by_text(offsets, starts, ends)
    return pa.StructArray.from_arrays([removed, kept], ["removed", "kept"])


def _group_spans_by_text(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, **extra_fields
) -> pa.Array:
    """Group a block's sorted spans into one list per text, with text-relative offsets."""
    list_offsets = starts.searchsorted(offsets)
    base = offsets[ragged.offsets_to_row_indices(list_offsets)]
    fields = {"start": starts - base, "end": ends - base, **extra_fields}
    return ragged.from_values(
        pa.StructArray.from_arrays(fields.values(), list(fields)), list_offsets
    )
