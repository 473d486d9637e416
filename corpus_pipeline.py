"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the documents table schema and ignore extra columns. Every stage accepts nulls
in any column, duplicate rows and empty input; its docstring describes how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from floodgauge.llm.frames import stored, text_or_empty
from floodgauge.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from floodgauge.llm.mixing import cyclic_weights, expand_copies, mix_sources
from floodgauge.llm.piece_coding import round_trip_pieces
from floodgauge.llm.queries import (
    MIX_BUDGET_SHARE,
    MIX_MAX_REPEATS,
    SOURCE_WEIGHTS,
    load_corpus_table,
    load_piece_model,
)
from floodgauge.llm.simhash import drop_near_duplicates
from floodgauge.llm.suffix_dedup import remove_repeated_bytes
from floodgauge.sources.scratch import working_folder

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
MIN_LANGUAGE_SCORE = 0.5
# A text matches no language if no language model encodes it in fewer bits than its raw bytes.
# Leading bytes have no context and are costly under any model, so short texts need this tolerance.
MAX_EXCESS_BITS = 32


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language fits the text and has a probability of at least 0.5.

    The model is trained on the labelled documents; if there are none, the result is empty. Texts
    that are null or contain no letters are dropped. Labels (including nulls) and duplicate rows
    are preserved.
    """
    predictions = identify_languages(docs, train_language_model(docs))
    excess_bits = (col("bits_per_byte") - 8) * octet_length(text_or_empty())
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        excess_bits <= MAX_EXCESS_BITS
    )
    return _as_documents(
        predictions.filter(is_identified & (col("score") >= MIN_LANGUAGE_SCORE))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(_as_documents(docs), shingle_words=3, max_bits=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence.

    Documents left empty by the removal are dropped. A partially matched multi-byte character is
    removed entirely, and ``n_chars`` is recomputed. Rows with nothing to remove pass through
    unchanged, including those with null or empty text.
    """
    has_removals = col("n_removed") > 0
    updated_columns = {
        "text": when(has_removals, col("kept_text")).otherwise(col("text")),
        "n_chars": when(has_removals, length("kept_text")).otherwise(col("n_chars")),
    }
    deduped = remove_repeated_bytes(_as_documents(docs), min_bytes=100)
    return _as_documents(
        deduped.filter(~has_removals | (col("kept_text") != "")).withColumns(
            updated_columns
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to two times with its original id.

    Null is treated as a separate source. Documents with no words are excluded.
    """
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed = mix_sources(docs, weights, MIX_BUDGET_SHARE, MIX_MAX_REPEATS)
    return _as_documents(expand_copies(mixed))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it round-trips losslessly. Null text counts as empty."""
    return round_trip_pieces(_as_documents(docs), load_piece_model()).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        (col("decoded") == text_or_empty()).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir/documents.parquet``, materializing each output as Parquet."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with working_folder(spark) as scratch_dir:
        for _, stage in cleaning_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(last_stage(spark, docs, sf_dir))


def _as_documents(df: DataFrame) -> DataFrame:
    return df.select(
        *[col(name).cast(dtype) for name, dtype in DOCUMENT_COLUMNS.items()]
    )
