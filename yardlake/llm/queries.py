"""Queries that run each operator on a full table in a data folder, with production parameters.

Large outputs such as token ids and cleaned texts are summarized by size and digest. Tokenizer files
are loaded from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.llm import (
    bpe,
    language,
    packing,
    simhash,
    suffix_tree,
    tasks,
    token_counts,
    topk,
)
from yardlake.llm.fingerprints import MinHash
from yardlake.llm.repeats import RepeatRemover
from yardlake.llm.successors import with_successor
from yardlake.llm.wrappers import extract_text

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_ID = 0
REPEAT_BYTES = 400
SIMHASH_WORDS = 4
SIMHASH_RADIUS = 4


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return tasks.repartition_if_needed(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", topk.quantize("embedding", scale=256).alias("vector")
    )
    matches_df = topk.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return matches_df.withColumnRenamed("match_id", "vec_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        read_documents(spark, folder).select("doc_id", "text"), tokenizer
    )
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("text").alias("decoded_sha256"),
    )


def fingerprint_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's MinHash and its similarity to the next document and an edited copy.

    The edited copy replaces the last quarter of the text with the start of the next document.
    """
    texts = read_documents(spark, folder).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = with_successor(texts, "doc_id", "text", "next").withColumn(
        "n_chars", F.length("text")
    )
    quarter = F.expr("int(n_chars div 4)")
    edited = F.concat(
        F.left("text", F.col("n_chars") - quarter), F.left("next", quarter)
    )
    minhash = MinHash()
    docs = minhash.with_fingerprints(
        docs.withColumn("edited_sha256", _sha256(edited)),
        fingerprint="text",
        edited_fingerprint=edited,
        next="next",
    )
    docs = minhash.with_similarities(
        docs,
        near_edited=("fingerprint", "edited_fingerprint"),
        near_next=("fingerprint", "next"),
    )
    return docs.select(
        "doc_id",
        F.col("n_chars").cast("long"),
        "edited_sha256",
        *(
            F.lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        "near_edited",
        "near_next",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate passage statistics and a digest of the remaining text."""
    cleaned_df = RepeatRemover(REPEAT_BYTES).remove(
        read_documents(spark, folder).select("doc_id", "text")
    )
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return cleaned_df.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, folder)
    predicted_df = train_language_model(docs).identify(docs)
    return predicted_df.select(
        "doc_id", _is_in_fold(1, of=3).alias("held_out"), "lang_pred", "score"
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language classifier on the labelled documents outside the held-out fold."""
    return language.train(docs.filter(~_is_in_fold(1, of=3)))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    docs = read_documents(spark, folder).select(
        "doc_id", _is_in_fold(2, of=7).alias("held_out"), "text"
    )
    scorer = suffix_tree.train(docs.filter("NOT held_out"))
    train_tokens = F.lit(scorer.tree.n_tokens).cast("long").alias("train_tokens")
    return scorer.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", "html"
    )
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, folder), tokenizer_path(PIECE_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components_df = simhash.near_duplicate_classes(
        read_documents(spark, folder),
        shingle_words=SIMHASH_WORDS,
        radius=SIMHASH_RADIUS,
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_documents(spark, folder))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to sequences, replacing each piece's token ids with a checksum."""
    pieces = packing.chunk_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    summary_df = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.assign_sequences(summary_df, SEQUENCE_TOKENS)


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
