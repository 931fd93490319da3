"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents(doc_id, text, lang, source)``, ``pages(page_id, url, html)`` and
``embeddings(vec_id, embedding)``, each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, make_struct
from runledger.llm import (
    embedding_dedup,
    language,
    mixing,
    packing,
    quality,
    shards,
    text_dedup,
    token_counts,
    url_rules,
    warc,
)
from runledger.llm.runtime import read_with_min_parallelism
from runledger.llm.tokens import tokenizer_path
from runledger.operators.joins import lookup
from runledger.session import new_temp_path, materialize

# Tokenizer files in TOKENIZER_DIR. END_OF_TEXT is the end-of-text token id of TOKENIZER.
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 50256
VOCABULARY_FILE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (1, 2, 3)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
)

# DuckDB reference queries for the operators expressible in SQL. Tests compare results against them.
PAGE_VERDICTS_SQL = (files(__package__) / "sql" / "page_verdicts.sql").read_text(
    "utf-8"
)
ARCHIVED_PAGES_SQL = (files(__package__) / "sql" / "archived_pages.sql").read_text(
    "utf-8"
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_min_parallelism(spark, f"{data_dir}/{table_name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many times each document is sampled when the sources are mixed by weight."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.build_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).report()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rule_structs = (
        make_struct(host=F.lit(h), path=F.lit(p), verdict=F.lit(v))
        for h, p, v in URL_RULES
    )
    rules_df = spark.tvf.inline(F.array(*rule_structs))
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the chunks of all documents into training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each payload's size and digest."""
    archive_dir = new_temp_path(spark, "archives")
    index_df = warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    payload_size = F.length("payload").cast("long")
    records_df = materialize(
        warc.read_records(index_df, archive_dir)
        .withColumn("size", payload_size)
        .drop("payload")
    )
    # The reader verifies each stored payload against its digest, so the digest is a safe join key
    # for resolving revisit records to the original payload.
    sizes_df = records_df.groupBy("payload_digest").agg(
        F.max("size").alias("payload_bytes")
    )
    return lookup(records_df, sizes_df, ["payload_digest"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document against the quality thresholds for its language and source."""
    quality_df = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.withColumn("outliers", F.array_join("outliers", ","))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled token shards and return a checksum of each stored slot."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = new_temp_path(spark, "shards")
    shards.write_shards(docs, shard_dir, tokenizer_path(TOKENIZER), END_OF_TEXT)
    return (
        shards.read_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents."""
    return text_dedup.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_path(VOCABULARY_FILE))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~_is_holdout()))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", *alias_all(held_out=_is_holdout()), "lang_pred", "score"
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
