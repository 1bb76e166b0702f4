"""Build training sequences from raw documents: filter by language, deduplicate, and pack.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Every stage handles nulls, duplicate rows,
extra columns of any name, and empty input, which produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.llm import queries, simhash, tasks
from yardlake.llm.language import has_letter
from yardlake.llm.repeats import PhraseLimits, RepeatRemover
from yardlake.storage.scratch import stored

MIN_LANGUAGE_SCORE = 0.5
# Only remove repeats over 50 words or, for scripts without spaces, of at least REPEAT_BYTES.
MAX_PHRASE = PhraseLimits(words=50, n_bytes=queries.REPEAT_BYTES - 1)
# Small enough to detect a 51-word repeat even if each word has only three letters.
WINDOW_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or have no majority language.

    If there are no labelled documents to train on, only documents without letters are dropped.
    """
    model = queries.train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    predictions_df = model.identify(_nest_row(docs))
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per SimHash cluster."""
    return simhash.drop_near_duplicates(
        tasks.repartition_if_needed(docs, "doc_id"),
        shingle_words=queries.SIMHASH_WORDS,
        radius=queries.SIMHASH_RADIUS,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. Other rows, including those with null text,
    pass through unchanged.
    """
    remover = RepeatRemover(WINDOW_BYTES)
    deduped_df = remover.remove(
        _nest_row(docs), whole_characters=True, spared=MAX_PHRASE
    )
    is_unchanged = F.size("removed") == 0
    remaining_text = F.col("kept").cast("string")
    updated_row = F.col("row").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        n_chars = F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    return (
        deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(row)
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text produces only the EOS token."""
    return queries.build_packing_plan(tasks.repartition_if_needed(docs, "doc_id"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ID and text, and nest all columns in ``row`` so operators cannot overwrite them."""
    return tasks.repartition_if_needed(docs, "doc_id").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
