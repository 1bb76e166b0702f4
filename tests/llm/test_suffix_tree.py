from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, read_input_texts
from tests.rows import make_arrow_table
from tests.support import assert_rows_equal, data_folder, records, to_sorted_tuples
from yardlake.llm import grams, queries, sql, suffix_tree, tasks
from yardlake.storage import scratch


@pytest.fixture(scope="module")
def scorer(spark):
    """Train a scorer on a corpus where "x" and "y" determine the token after "m" and noise is uninformative."""
    rng = random.Random(0)
    phrases = ["x m a", "y m b", "n1", "n2", "n3"]
    texts = [
        " ".join(rng.choices(phrases, k=100)) + f" rare{n % 150}" for n in range(200)
    ]
    return suffix_tree.train(make_documents_df(spark, texts))


@cache
def collected(tree):
    symbols = {row.word: row.symbol for row in tree.vocabulary.collect()}
    symbols = {
        word: symbol
        for word, symbol in symbols.items()
        if symbol != suffix_tree.RARE_SYMBOL
    }
    escape_weights = {tuple(row.gram): row.escape for row in tree.contexts.collect()}
    ngram_probs = {
        tuple(row.gram): row.probability for row in tree.continuations.collect()
    }
    return symbols | {None: suffix_tree.RARE_SYMBOL}, escape_weights, ngram_probs


def next_symbol_probabilities(tree, history):
    symbols, escape_weights, ngram_probs = collected(tree)
    context = tuple(
        symbols.get(word, symbols[None])
        for word in [suffix_tree.END_TOKEN, *history.split()]
    )

    def get_probability(ngram):
        return ngram_probs.get(ngram) or escape_weights.get(
            ngram[:-1], 1
        ) * get_probability(ngram[1:])

    return {
        word: get_probability((*context, symbol)) for word, symbol in symbols.items()
    }


def reference_scores(train_texts, texts):
    word_counts = Counter(word for text in train_texts for word in [*text.split(), ""])
    weights = Counter({None: 1})
    next_counts = defaultdict(Counter)
    for word, count in word_counts.items():
        weights[word if count >= 4 else None] += count + 1

    def get_transitions(text):
        symbols = [
            word if word_counts[word] >= 4 else None for word in ["", *text.split(), ""]
        ]
        return [
            (tuple(symbols[max(n - 3, 0) : n]), symbols[n])
            for n in range(1, len(symbols))
        ]

    for context, symbol in (
        transition for text in train_texts for transition in get_transitions(text)
    ):
        for start in range(len(context)):
            next_counts[context[start:]][symbol] += 1

    @cache
    def get_distribution(context):
        if not context:
            return {
                symbol: weight / weights.total() for symbol, weight in weights.items()
            }
        backoff = get_distribution(context[1:])
        total = next_counts[context].total()
        frequent = {
            symbol: count
            for symbol, count in next_counts[context].items()
            if count >= 4
        }
        tail_count = total - sum(frequent.values())
        tail_mass = 1 - sum(map(backoff.get, frequent))
        outcomes = [
            *((count, backoff[symbol]) for symbol, count in frequent.items()),
            (tail_count, tail_mass),
        ]
        divergence = sum(
            count * np.log(count / total / p) for count, p in outcomes if count
        )
        if divergence <= len(frequent) * np.log(word_counts.total()) / 2:
            return backoff
        adjusted = {
            s: (
                frequent[s] - 0.75
                if s in frequent
                else tail_count * backoff[s] / tail_mass
            )
            for s in backoff
        }
        return {
            s: (adjusted[s] + (10 + 0.75 * len(frequent)) * backoff[s]) / (total + 10)
            for s in backoff
        }

    def score_token(word, transition):
        context, symbol = transition
        return np.log10(
            get_distribution(context)[symbol]
            * (word_counts[word] + 1)
            / weights[symbol]
        )

    return [
        sum(map(score_token, [*text.split(), ""], get_transitions(text)))
        for text in texts
    ]


def test_counts_and_base_scores_match_reference_sql(spark, corpus):
    held_out = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id in read_input_texts(corpus)
    ]
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{corpus}/documents.parquet"))
        connection.register(
            "folds", make_arrow_table(held_out, "doc_id bigint, held_out boolean")
        )
        expected = connection.execute(sql.UNIGRAM_LIKELIHOODS).fetchall()
    result = to_sorted_tuples(queries.document_likelihoods(spark, corpus))
    assert_rows_equal([row[:-1] for row in result], expected)
    assert all(-np.inf < row[-1] < 0 for row in result)


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_df = queries.document_likelihoods(spark, data_folder("sf0.01"))
    held_out = records(scored_df.filter("held_out"))
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain > 0.1 * sum(row["n_tokens"] for row in held_out)


@pytest.mark.parametrize(
    "history", ["", "x", "n1 x m", "m", "b n2 n2", "unseen", "a a a"]
)
def test_next_symbol_probabilities_are_positive_and_sum_to_one(scorer, history):
    probabilities = next_symbol_probabilities(scorer.tree, history).values()
    assert sum(probabilities) == pytest.approx(1) and min(probabilities) > 0


def test_context_is_pruned_unless_more_informative_than_its_suffix(scorer):
    assert next_symbol_probabilities(scorer.tree, "m")["a"] == pytest.approx(
        0.5, abs=0.05
    )
    assert next_symbol_probabilities(scorer.tree, "x m")["a"] > 0.99
    assert next_symbol_probabilities(
        scorer.tree, "n1 x m"
    ) == next_symbol_probabilities(scorer.tree, "unseen x m")
    assert next_symbol_probabilities(scorer.tree, "n1 n2") == next_symbol_probabilities(
        scorer.tree, "n3 n2"
    )


def test_score_is_sum_of_token_log_probabilities(spark, scorer):
    tree = scorer.tree
    transitions = {
        "": "x",
        "x": "m",
        "x m": "a",
        "x m a": None,
        "x m a rare7": suffix_tree.END_TOKEN,
    }
    rare_share = (2 + 1) / (200 + 150 + 1)
    expected = np.log10(
        [
            rare_share,
            *(
                next_symbol_probabilities(tree, ctx)[word]
                for ctx, word in transitions.items()
            ),
        ]
    )
    docs = make_documents_df(spark, ["X m a rare7"] * 2, ids=[None, None])
    scored_df = scorer.score(
        docs.withColumns(dict.fromkeys(["score", "row", "gain"], F.lit("mine")))
    )
    assert_rows_equal(
        to_sorted_tuples(scored_df, "row", "n_known", "score"),
        [("mine", 5, expected.sum().item())] * 2,
    )


def test_learns_rare_contexts_in_large_corpus(spark):
    long_word = "q" * 100
    texts = ["a b " * 5000] * 60 + ["seldom follower", f"{long_word} other"] * 4
    scorer = suffix_tree.train(make_documents_df(spark, texts))
    eval_texts = [
        "seldom follower",
        "seldom other",
        f"{long_word} other",
        f"{long_word} follower",
    ]
    scores = dict(
        to_sorted_tuples(
            scorer.score(make_documents_df(spark, eval_texts)), "doc_id", "score"
        )
    )
    assert scores[0] > scores[1] + 3 and scores[2] > scores[3] + 3


@pytest.mark.parametrize("outgrown", [False, True], ids=["shortcuts", "outgrown"])
def test_scores_match_reference_across_batches(spark, configure, monkeypatch, outgrown):
    if outgrown:
        monkeypatch.setattr(suffix_tree, "_HEAD_WORDS", 5)
        monkeypatch.setattr(grams, "_LARGEST_SIEVE_BYTES", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(1)
    phrases = ["x k m a", "y k m b", "z m c"] * 20 + [f"w{n}" for n in range(600)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 30))) for _ in range(400)]
    scored_df = suffix_tree.train(make_documents_df(spark, texts[:300])).score(
        make_documents_df(spark, texts)
    )
    scores = [
        score for _, score in sorted(to_sorted_tuples(scored_df, "doc_id", "score"))
    ]
    assert scores == pytest.approx(reference_scores(texts[:300], texts), rel=1e-9)


def test_only_scoring_tokens_remain_on_disk(spark, monkeypatch, tmp_path):
    tasks.prepare_session(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    docs = make_documents_df(spark, ["a b c"] * 8)
    original_setting = spark.conf.get(scratch.CLEANUP_SETTING)
    scored_df = suffix_tree.train(
        docs, growth=suffix_tree.TreeParams(max_depth=1)
    ).score(docs)
    assert to_sorted_tuples(scored_df, "n_known") == [(4,)] * 8
    files = tmp_path.glob("*/*.parquet")
    assert (
        len({path.parent for path in files if "tokens" in pq.read_schema(path).names})
        == 1
    )
    assert spark.conf.get(scratch.CLEANUP_SETTING) == original_setting


@pytest.mark.parametrize("keys", [[], [0], [7, 3, 7, 0], [1 << 62, 5, 1 << 62]])
def test_unique_with_inverse_sorts_and_indexes_keys_of_any_width(keys):
    unique_keys, inverse = grams._unique_with_inverse(np.array(keys, np.int64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[inverse].tolist() == keys
    )


def test_ngrams_with_hash_collisions_are_counted_separately():
    symbols = np.array([2, 3, 2, 3, 3, 3, 0], np.int32)
    result = grams.distinct(symbols, 2, np.zeros(7, np.uint64), np.ones(7, bool))
    ngrams = result.grams.repeat(result.counts, axis=0)[result.places.argsort()]
    assert ngrams.tolist() == [[0, 2], [2, 3], [3, 2], [2, 3], [3, 3], [3, 3], [3, 0]]


def test_scoring_skips_lookups_for_common_words_and_rare_max_order_ngrams(
    spark, monkeypatch
):
    docs = make_documents_df(spark, ["a b", "c d"] * 8)
    scorer = suffix_tree.train(docs, growth=suffix_tree.TreeParams(max_depth=1))
    original_lookup, lengths = grams.answers, []

    def spy_lookup(requests_df, *args):
        lengths.append(to_sorted_tuples(requests_df.select("length").distinct()))
        return original_lookup(requests_df, *args)

    monkeypatch.setattr(grams, "answers", spy_lookup)
    for text in ("a b", "b a"):
        scorer.score(make_documents_df(spark, [text]))
    assert lengths == [[(2,)], []]


def test_training_leaves_only_model_tables_on_disk(spark, monkeypatch, tmp_path):
    tasks.prepare_session(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    suffix_tree.train(
        make_documents_df(spark, ["a b c"] * 8),
        growth=suffix_tree.TreeParams(max_depth=1),
    )
    column_sets = {
        frozenset(pq.read_schema(path).names) for path in tmp_path.glob("*/*.parquet")
    }
    assert column_sets and all(
        columns & {"word", "probability", "escape"} for columns in column_sets
    )
