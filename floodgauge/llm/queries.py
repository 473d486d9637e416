"""Queries that run each corpus operator with production settings on a table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from floodgauge.llm.frames import configure_text_session, stored
from floodgauge.llm.language_id import identify_languages, train_language_model
from floodgauge.llm.mixing import cyclic_weights, mix_sources, word_count
from floodgauge.llm.neighbours import build_index, effort_for_recall, search
from floodgauge.llm.piece_coding import round_trip_pieces
from floodgauge.llm.piece_model import PieceModel
from floodgauge.llm.recompression import remove_repeated_words
from floodgauge.llm.simhash import near_duplicate_groups
from floodgauge.llm.suffix_dedup import remove_repeated_bytes
from floodgauge.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from floodgauge.operators.projection import parameter_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return configure_text_session(spark).read.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceModel.load(Path(model_dir, "piece_bpe_32k.model"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash (3-word shingles, Hamming distance at most 3)."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, max_bits=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a word budget of 150% of the corpus across documents, using each at most twice."""
    docs = load_corpus_table(spark, data_dir, "documents")
    size_col = word_count().alias("size")
    sizes_df = stored(docs.select("doc_id", col("source").cast("string"), size_col))
    weights = cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    mixed_df = mix_sources(
        sizes_df, weights, MIX_BUDGET_SHARE, MIX_MAX_REPEATS, size=col("size")
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return per-document statistics."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, tuned to 96% recall."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    index = build_index(embeddings)
    return search(
        index, queries, 20, effort_for_recall(index, queries, 20, recall=0.96)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = load_corpus_table(spark, data_dir, "documents")
    model = load_piece_model()
    return round_trip_pieces(docs, model).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus and return per-document statistics."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return remove_repeated_words(docs, window_words=20).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = load_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = load_corpus_table(spark, data_dir, "pages")
    rules = parameter_table(spark, ("host", "path", "verdict"), URL_RULES)
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
