"""Encode the corpus to token ids, decode it again, and digest both, to prove a tokenised copy complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import decode_documents, encode_documents
from tillroll.llm.common import read


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs``.

    Ids are hashed as little-endian unsigned 32-bit integers. ``decoded_sha256`` equals the SHA-256 of the
    text's UTF-8 bytes exactly when the round trip lost nothing.
    """
    both = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return both.select("doc_id", tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document of the corpus."""
    return token_digests(read(spark, tables_dir, "documents"))
