from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import query_duckdb, assert_rows_equal, data_folder, to_sorted_tuples
from yardlake.llm import queries, sql
from yardlake.llm.topk import top_k


def make_vector_table(rows, dtype=pa.int64(), vector_col="vector"):
    ids, vectors = zip(*rows) if rows else ((), ())
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            vector_col: pa.array(vectors, pa.list_(dtype)),
        }
    )


def brute_force_top_k(rows, k):
    for query_id, query in rows:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, match_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, match_id, -score


def test_nearest_embeddings_match_reference_sql(spark):
    data_dir = data_folder("sf0.1")
    expected = query_duckdb(data_dir, sql.NEAREST_EMBEDDINGS)
    assert_rows_equal(queries.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize("slices", [1, 3])
def test_tiled_top_k_is_exact_with_ties_duplicates_and_ragged_vectors(spark, slices):
    rng = random.Random(slices)
    vectors = [
        [rng.randint(-3, 3) for _ in range(rng.choice([0, 2, 5, 5, 5]))]
        for _ in range(60)
    ]
    vectors += [[3, 3, 3, 3, 3]] * 30 + [[2**30 + 1, 1], [2**30 + 3, -1]]
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -5))
    df = spark.createDataFrame(
        make_vector_table([*rows, *rows[:9], (None, [9]), (999, None)])
    )
    df = df.withColumns(dict.fromkeys(["score", "rank", "query", "shard"], F.lit("x")))
    result_df = top_k(df, df, 4, slices=slices, tile_rows=25)
    assert to_sorted_tuples(result_df) == sorted(brute_force_top_k(rows, 4))


def test_scores_saturate_on_int64_overflow(spark):
    df = spark.createDataFrame(
        make_vector_table([(0, [2**62] * 2), (1, [2**62] * 2), (2, [0, 1])])
    )
    assert to_sorted_tuples(top_k(df.limit(1), df, 2), "rank", "match_id") == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, [1.0])], []),
        (
            [
                (0, [1.0]),
                (1, [-0.001]),
                (50, None),
                (2, [None]),
                (3, [math.nan]),
                (4, [math.inf]),
            ],
            [(0, 1, 1, -256)],
        ),
    ],
    ids=["empty", "alone", "unusable"],
)
def test_returns_all_valid_neighbors_when_fewer_than_five(
    spark, tmp_path, rows, expected
):
    pq.write_table(
        make_vector_table(rows, pa.float32(), "embedding"),
        tmp_path / "embeddings.parquet",
    )
    assert (
        to_sorted_tuples(queries.nearest_embeddings(spark, str(tmp_path))) == expected
    )
