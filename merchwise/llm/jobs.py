"""Corpus jobs over the tables of a folder: ``documents``, ``pages`` and ``embeddings``.

Each job applies one operator to a whole table and returns small columns, such
as counts, checksums and group ids, that later steps can join or compare.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwise.llm import (
    embedding_dedup,
    exact_dedup,
    hard_negatives,
    language_id,
    packing,
    pieces,
    pii,
    sharding,
    simhash,
    toxicity,
)
from merchwise.llm.vector_codes import compress


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    placed = sharding.assign_shards(_documents(spark, source), shards)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def places(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))),
            ",",
        )

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return pii.annotate(_documents(spark, source)).select(
        "doc_id",
        *(
            F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS
        ),
        F.sha2(places(of(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of them, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from the labels of those not held out."""
    docs = _documents(spark, source)
    model = language_id.fit(docs.filter(~held_out()))
    return language_id.identify(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_pieces(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Number and checksums of every document's SentencePiece ids, spans and decoded text."""
    model = _tokenizer(tokenizers, "piece_bpe_32k.model")
    return pieces.encode_pieces(_documents(spark, source), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("spans", 256).alias("spans_sha256"),
    )


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.find_copies(_documents(spark, source))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, source), shingle=3, distance=3)


def packed_documents(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document in sequences of at most 2048 tokens."""
    packed = packing.pack(_documents(spark, source), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Number of near duplicates of every embedding and the group they form."""
    return embedding_dedup.near_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = _documents(spark, source), spark.read.parquet(f"{source}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.filter(~held))
    return toxicity.rate(docs, model).select(
        "doc_id",
        held.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a checksum of the codebooks."""
    coded, codebooks = compress(spark.read.parquet(f"{source}/embeddings.parquet"))
    totals = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    # One byte of each 32-bit code; codebooks have no more than 16 entries.
    code = F.regexp_replace(F.lower(F.hex("codes")), "(..)000000", "$1")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        code.alias("code"),
        "error",
        "label_error",
        F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def vector_negatives(spark: SparkSession, source: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of the labels moved on by one.

    The moved labels stand for wrong ones, which a miner has to live with.
    """
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), "vec_id % 100 = 0")
