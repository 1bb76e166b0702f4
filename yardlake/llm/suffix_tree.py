"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer, Tishby 1996).

Each text is tokenized into words plus an end token. The root of the tree is the unigram
distribution of the training tokens with add-one smoothing. Deeper nodes are contexts that meet a
minimum count and whose next-symbol distribution diverges from that of their suffix. Each token is
scored using its longest matching context, whose distribution is smoothed towards its suffix's.

All counts are exact, and the tree is stored as materialized tables that scale with the corpus. A
text's score is its root log probability plus a sum of n-gram adjustments, fetched by sharded
lookup. Rare words map to one symbol and split its probability in the same ratios as at the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardlake.functions.quoting import sql_name
from yardlake.llm import grams, ragged, tasks
from yardlake.llm.words import split_words
from yardlake.operators.joins import union_all
from yardlake.storage.scratch import short_lived_shuffles, stored, temporary

# The empty string marks the end of a text. In a context, it marks the start of a text.
END_TOKEN = ""
RARE_SYMBOL = 1
_HEAD_WORDS = 500_000
_MAX_HEAD_WORD_BYTES = 64
# Words and n-grams are deduplicated per block, so larger blocks reduce shuffle volume.
_BATCHES_PER_BLOCK = 2
_BLOCKS_PER_SEARCH = 4
_BLOCK_SCHEMA = (
    "words array<string>, n_tokens long, tokens binary, offsets binary, carried binary"
)
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for training a suffix tree.

    ``min_count`` is the minimum frequency for a word to get its own symbol, a context to be tested,
    or a continuation to be stored. Smoothing subtracts ``discount`` from each count and uses the
    suffix distribution as a prior with ``strength`` pseudo-counts.
    """

    max_depth: int = 3
    min_count: int = 4
    discount: float = 0.75
    strength: float = 10.0


@dataclass(frozen=True)
class SuffixTree:
    """The materialized tables of a suffix tree. Each ``gram`` is an array of symbols.

    ``vocabulary`` holds every training ``word`` with its ``count`` and ``symbol``. ``contexts``
    holds each retained ``gram`` with its ``escape``, the backoff weight applied to the suffix
    probability of unlisted symbols. ``continuations`` holds each listed ``gram`` with the
    ``probability`` of its last symbol and its ``lift``, the ratio of that probability to the
    backoff probability. The root lists all symbols.
    """

    vocabulary: DataFrame
    contexts: DataFrame
    continuations: DataFrame
    n_tokens: int
    n_distinct: int
    depth: int


@dataclass(frozen=True)
class Scorer:
    """A suffix tree with two size-bounded broadcasts that speed up scoring without changing scores.

    ``head`` holds the most frequent words, which skip the vocabulary join and sharded lookup.
    ``sieves`` holds membership filters used to skip lookups of n-grams that cannot be in the tree.
    """

    tree: SuffixTree
    head: Broadcast[pa.Table]
    sieves: Broadcast[dict[int, np.ndarray]]

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        The scores are the log10 probabilities of the whole text under the root and the full tree,
        respectively. A null or empty text contains only the end token. All rows are preserved, and
        existing columns with these names are overwritten.
        """
        tree = self.tree
        passthrough_columns = docs.drop(text_column, *_SCORE_TYPES).columns
        input_df = docs.select(
            *(
                docs[sql_name(name)].alias(f"carried_{n}")
                for n, name in enumerate(passthrough_columns)
            ),
            F.make_valid_utf8(text_column).alias("text"),
        )
        head, ngram_filters = self.head, self.sieves
        with (
            short_lived_shuffles(docs.sparkSession),
            _with_vocabulary_entries(
                _pack_blocks(input_df, head), tree.vocabulary
            ) as enriched_blocks,
        ):
            blocks = stored(enriched_blocks)
        (n_input_tokens,) = blocks.agg(F.zeroifnull(F.sum("n_tokens"))).first()
        n_shards = grams.compute_shard_count(
            n_input_tokens + tree.continuations.count() + tree.contexts.count()
        )
        max_length = tree.depth + 1
        denominator = tree.n_tokens + tree.n_distinct + 1
        gains = tree.contexts.select("gram", F.log10("escape").alias("value")).union(
            tree.continuations.filter("lift != 1").select("gram", F.log10("lift"))
        )
        head_gains = docs.sparkSession.sparkContext.broadcast(
            _collect_head_gains(gains)
        )

        def iter_lookup_ngrams(symbols: np.ndarray) -> Iterator[grams.NgramOccurrences]:
            for length, hashes, passes_filter in grams.filter_ngrams(
                symbols, max_length, ngram_filters.value
            ):
                needs_lookup = (
                    passes_filter if length > 1 else symbols >= len(head_gains.value)
                )
                yield grams.distinct(symbols, length, hashes, needs_lookup)

        def build_lookup_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_single_rows(batches):
                for occurrences in iter_lookup_ngrams(_lookup_symbols(block, head)):
                    yield from grams.to_shard_batches(
                        block["block"][0].as_py(), occurrences.grams, n_shards
                    )

        def score_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
            symbols, counts = _lookup_token_fields(
                block, head, symbol=RARE_SYMBOL, count=0
            )
            base_score = np.log10((counts + 1) / denominator)
            score = base_score + np.append(head_gains.value, 0).take(
                symbols, mode="clip"
            )
            for occurrences in iter_lookup_ngrams(symbols):
                values = grams.unpack_lookup_values(
                    occurrences.grams, block_results, n_shards
                )
                np.add.at(score, occurrences.places, values.repeat(occurrences.counts))
            offsets = grams.decompress_array(block["offsets"][0].as_py(), np.int64)
            sums = (
                ragged.row_sums(values, offsets)
                for values in (counts > 0, base_score, score)
            )
            passthrough = pa.ipc.open_stream(block["carried"][0].as_py()).read_all()
            names = [*passthrough.column_names, *_SCORE_TYPES]
            return pa.table([*passthrough.columns, np.diff(offsets), *sums], names)

        requests = tasks.map_partitions(
            blocks.drop("carried", "offsets"),
            build_lookup_requests,
            grams.SHARD_BATCH_SCHEMA,
        )
        lookup_results = grams.answers(requests, gains, n_shards)
        schema = StructType([*input_df.drop("text").schema])
        for name, data_type in _SCORE_TYPES.items():
            schema.add(name, data_type)
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        return cogrouped.applyInArrow(score_block, schema).toDF(
            *passthrough_columns, *_SCORE_TYPES
        )


def train(
    docs: DataFrame, text_column: str = "text", growth: TreeParams = TreeParams()
) -> Scorer:
    """Train on all full texts, treating null as empty. Empty input gives any text probability 1."""
    spark = docs.sparkSession
    texts = docs.select(F.make_valid_utf8(text_column).alias("text"))
    partial_counts = tasks.map_partitions(
        texts, _count_words, "word string, count long"
    )
    with short_lived_shuffles(spark):
        with temporary(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        ) as words:
            n_tokens, n_distinct = words.agg(
                F.zeroifnull(F.sum("count")), F.count("*")
            ).first()
            vocabulary = _with_symbols(words, growth.min_count)
        head = spark.sparkContext.broadcast(_collect_vocabulary_head(vocabulary))
        with (
            _with_vocabulary_entries(_pack_blocks(texts, head), vocabulary) as df,
            temporary(df) as blocks,
        ):
            return _build_tree(blocks, vocabulary, head, n_tokens, n_distinct, growth)


def _build_tree(
    blocks: DataFrame,
    vocabulary: DataFrame,
    head: Broadcast,
    n_tokens: int,
    n_distinct: int,
    growth: TreeParams,
) -> Scorer:
    """Build the tree level by level. The result has no lineage dependency on ``blocks``."""
    spark = blocks.sparkSession
    n_shards = grams.compute_shard_count(n_tokens)
    unseen = spark.range(1, numPartitions=1).select(F.lit(RARE_SYMBOL), F.lit(0))
    seen = vocabulary.select("symbol", "count")
    root = seen.union(unseen).groupBy(F.array("symbol").alias("gram"))
    probability = F.sum(F.col("count") + 1) / (n_tokens + n_distinct + 1)
    root = root.agg(F.sum("count").alias("count"), probability.alias("probability"))
    levels = [stored(root.withColumn("lift", F.lit(1.0)))]
    contexts = [levels[0].select("gram", F.lit(1.0).alias("escape")).limit(0)]
    ngram_filters = spark.sparkContext.broadcast({})
    for depth in range(1, growth.max_depth + 1):
        partial_counts = _count_ngrams(blocks, head, ngram_filters, depth + 1, n_shards)
        ngram_counts = grams.aggregate_counts(partial_counts, growth.min_count).drop(
            "length"
        )
        with temporary(
            _with_expected_probability(ngram_counts, levels[-1], depth)
        ) as candidates:
            ngram_filter = grams.build_membership_filter(candidates, depth + 1)
            retained, level = _select_contexts(
                candidates, levels[-1], depth, n_tokens, growth
            )
        ngram_filters = spark.sparkContext.broadcast(
            ngram_filters.value | {depth + 1: ngram_filter}
        )
        contexts.append(retained)
        levels.append(level)
    continuations = union_all(levels).filter("lift IS NOT NULL").drop("count")
    tables = vocabulary, union_all(contexts), continuations
    return Scorer(
        SuffixTree(*tables, n_tokens, n_distinct, growth.max_depth), head, ngram_filters
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tasks.merge_batches(batches, _BATCHES_PER_BLOCK):
        tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": tokens.dictionary, "count": np.bincount(tokens.indices)}
        )


def _count_ngrams(
    blocks: DataFrame,
    head: Broadcast,
    ngram_filters: Broadcast,
    length: int,
    n_shards: int,
) -> DataFrame:
    """Count potentially frequent n-grams of the given length in each block, batched by shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            symbols = _lookup_symbols(block, head)
            *_, candidates = grams.filter_ngrams(symbols, length, ngram_filters.value)
            occurrences = grams.distinct(symbols, *candidates)
            yield from grams.to_shard_batches(
                0, occurrences.grams, n_shards, occurrences.counts
            )

    return tasks.map_partitions(
        blocks.select("tokens", "entries"), count_partition, grams.SHARD_BATCH_SCHEMA
    )


def _with_expected_probability(
    ngrams: DataFrame, previous_level: DataFrame, depth: int
) -> DataFrame:
    """Add an ``expected`` column with the probability predicted by each n-gram's suffix."""
    suffixes = previous_level.selectExpr(
        "gram AS suffix", "probability AS expected"
    ).hint("merge")
    return ngrams.join(
        suffixes, _ngram_join_condition(F.slice("gram", 2, depth), F.col("suffix"))
    ).drop("suffix")


def _ngram_join_condition(gram: Column, other: Column) -> Column:
    """Match n-grams with a hash as the leading join key, so the sort rarely compares arrays."""
    return (F.xxhash64(gram) == F.xxhash64(other)) & (gram == other)


def _select_contexts(
    candidates: DataFrame,
    previous_level: DataFrame,
    depth: int,
    n_tokens: int,
    growth: TreeParams,
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts retained from ``previous_level`` and the probabilities of ``candidates``.

    A context is retained if its Kullback-Leibler divergence from its suffix, multiplied by its
    count, exceeds the Bayesian information criterion (BIC) penalty for its listed symbols. Symbols
    following a pruned context fall back to the suffix probability and have a null ``lift``.
    """
    count, total, expected, n_listed = map(
        F.col, ["count", "total", "expected", "n_listed"]
    )
    context = F.slice("gram", 1, depth)
    context_stats = candidates.groupBy(context.alias("context")).agg(
        F.count("*").alias("n_listed"),
        F.sum(count).alias("listed"),
        F.greatest(1 - F.sum(expected), F.lit(1e-12)).alias("expected_rest"),
        F.sum(count * F.log(count / expected)).alias("surprise"),
    )
    totals = previous_level.selectExpr("gram AS context", "count AS total")

    unlisted_count = total - F.col("listed")
    expected_rest = F.col("expected_rest")
    divergence = F.col("surprise") - F.col("listed") * F.log(total)
    divergence += unlisted_count * F.log(
        F.greatest(unlisted_count, F.lit(1)) / total / expected_rest
    )
    prior_weight = growth.strength + growth.discount * n_listed
    total_weight = total + growth.strength
    backoff_weight = (unlisted_count / expected_rest + prior_weight) / total_weight
    retained = stored(
        context_stats.join(totals.hint("merge"), "context")
        .filter(divergence > n_listed * math.log(max(n_tokens, 1)) / 2)
        .select("context", "n_listed", "total", backoff_weight.alias("escape"))
    )
    smoothed = (count - growth.discount + prior_weight * expected) / total_weight
    level = candidates.join(
        retained.hint("merge"), _ngram_join_condition(context, F.col("context")), "left"
    ).select(
        "gram",
        "count",
        F.coalesce(smoothed, expected).alias("probability"),
        (smoothed / expected / F.col("escape")).alias("lift"),
    )
    return retained.selectExpr("context AS gram", "escape"), stored(level)


def _with_symbols(words: DataFrame, min_count: int) -> DataFrame:
    """Assign symbol IDs by descending count, so frequent words get small IDs that compress well."""
    ranked = words.orderBy(F.desc("count"), "word").withColumn(
        "part", F.spark_partition_id()
    )
    ranked = stored(ranked.withColumn("place", F.monotonically_increasing_id()))
    is_frequent = F.col("count") >= min_count
    partition_stats = (
        ranked.filter(is_frequent)
        .groupBy("part")
        .agg(F.min("place"), F.count("*"))
        .collect()
    )
    id_offsets = [0] * (max((row.part for row in partition_stats), default=0) + 1)
    next_symbol = RARE_SYMBOL + 1
    for partition_id, first_id, size in sorted(partition_stats):
        id_offsets[partition_id], next_symbol = (
            next_symbol - first_id,
            next_symbol + size,
        )
    if next_symbol > np.iinfo(np.int32).max:
        raise ValueError(f"{next_symbol} symbols do not fit in 32 bits")
    symbol = (
        F.when(F.col("word") == END_TOKEN, grams.END_SYMBOL)
        .when(is_frequent, F.col("place") + F.get(F.lit(id_offsets), "part"))
        .otherwise(RARE_SYMBOL)
    )
    return ranked.select("word", "count", symbol.cast("int").alias("symbol"))


def _collect_vocabulary_head(vocabulary: DataFrame) -> pa.Table:
    is_common = (F.col("symbol") != RARE_SYMBOL) & (F.col("symbol") < _HEAD_WORDS)
    is_short = F.octet_length("word") <= _MAX_HEAD_WORD_BYTES
    return (
        vocabulary.filter(is_common & is_short)
        .toArrow()
        .sort_by("symbol")
        .combine_chunks()
    )


def _collect_head_gains(gains: DataFrame) -> np.ndarray:
    """Collect the gains of the most frequent unigrams into an array indexed by symbol."""
    unigrams = gains.filter(F.size("gram") == 1).select(
        F.get("gram", 0).alias("symbol"), "value"
    )
    head_unigrams = unigrams.filter(F.col("symbol") < _HEAD_WORDS).toArrow()
    return np.bincount(
        head_unigrams["symbol"].to_numpy(), head_unigrams["value"].to_numpy()
    )


def _pack_blocks(df: DataFrame, head: Broadcast) -> DataFrame:
    """Pack ``df`` into one-row blocks of a few megabytes, storing non-text columns in ``carried``.

    ``tokens`` indexes into the vocabulary head concatenated with the block's remaining ``words``.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = tasks.merge_batches(batches, _BATCHES_PER_BLOCK)
        for tokens, offsets, passthrough, indices in _lookup_head_indices(
            batches, head
        ):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), passthrough.schema
            ) as stream:
                stream.write_batch(passthrough)
            words = tokens.dictionary.filter(indices < 0)
            indices[indices < 0] = len(head.value) + np.arange(len(words))
            yield pa.record_batch(
                {
                    "words": ragged.from_values(words, np.array([0, len(words)])),
                    "n_tokens": [len(tokens)],
                    "tokens": [
                        grams.compress_array(indices[tokens.indices.to_numpy()])
                    ],
                    "offsets": [grams.compress_array(offsets)],
                    "carried": [sink.getvalue().to_pybytes()],
                }
            )

    blocks = tasks.map_partitions(df, pack_partition, _BLOCK_SCHEMA)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _lookup_head_indices(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray, pa.RecordBatch, np.ndarray]]:
    """Yield each batch's tokens, offsets, passthrough columns and word indices in ``head``.

    Missing words get index -1. Each lookup hashes all of ``head``, so several batches share one.
    """
    tokenized = (
        (*_tokenize(batch["text"]), batch.drop_columns("text")) for batch in batches
    )
    while batch_group := list(islice(tokenized, _BLOCKS_PER_SEARCH)):
        words = [tokens.dictionary for tokens, *_ in batch_group]
        indices = (
            pc.index_in(pa.chunked_array(words), head.value["word"])
            .fill_null(-1)
            .to_numpy()
        )
        for batch, batch_indices in zip(
            batch_group, np.split(indices.copy(), np.cumsum([*map(len, words)]))
        ):
            yield *batch, batch_indices


@contextmanager
def _with_vocabulary_entries(
    packed: DataFrame, vocabulary: DataFrame
) -> Iterator[DataFrame]:
    """Replace each block's ``words`` with the matching vocabulary ``entries``."""
    with temporary(packed) as blocks:
        entries = (
            blocks.select("block", F.posexplode("words").alias("place", "word"))
            .join(vocabulary.hint("shuffle_hash"), "word")
            .repartition("block")
            .groupBy("block")
            .agg(F.collect_list(F.struct("place", "symbol", "count")).alias("entries"))
        )
        yield blocks.drop("words").join(entries.hint("merge"), "block", "left")


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _lookup_symbols(block: pa.RecordBatch, head: Broadcast) -> np.ndarray:
    return next(_lookup_token_fields(block, head, symbol=RARE_SYMBOL))


def _lookup_token_fields(
    block: pa.RecordBatch | pa.Table, head: Broadcast, **defaults: int
) -> Iterator[np.ndarray]:
    """Yield per-token values for each field in ``defaults``, using its default for unknown words."""
    tokens = grams.decompress_array(block["tokens"][0].as_py(), np.int32)
    for field, default in defaults.items():
        head_values = head.value[field].to_numpy()
        block_values = np.full(
            max(tokens.max() + 1 - len(head_values), 0), default, head_values.dtype
        )
        if (entries := block["entries"][0].values) is not None:
            block_values[entries.field("place").to_numpy()] = entries.field(
                field
            ).to_numpy()
        yield np.concatenate([head_values, block_values]).take(tokens)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded tokens, including end tokens, and per-text token offsets."""
    data, bounds, offsets = split_words(texts)
    bounds = np.insert(bounds, offsets[1:], bounds[offsets[1:]])
    tokens = ragged.from_bytes(data, bounds).dictionary_encode()
    words = pc.ascii_rtrim(tokens.dictionary.view(pa.string()), " ")
    return pa.DictionaryArray.from_arrays(tokens.indices, words), offsets + np.arange(
        len(offsets)
    )
