"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that follow them. A byte is
encoded in the longest known context in which it was observed, with an escape cost for each longer
one (method C with exclusions: Moffat, "Implementing the PPM data compression scheme", 1990). Counts
are not updated during scoring, and the predicted language is the one with the shortest code length.

A byte n-gram, or *gram*, is packed into one integer: a sentinel 1 bit followed by its bytes.
Shifting out the last byte gives its context, and 1 is the root of the tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    get,
    lit,
    octet_length,
    transform,
    when,
)

from floodgauge.llm.arrays import flatten_bytes, frugal, release_memory
from floodgauge.llm.frames import (
    let,
    configure_text_session,
    stored,
    text_or_empty,
    unique_column_name,
)
from floodgauge.operators.projection import with_column_once
from floodgauge.sources.scratch import working_folder

UNDETERMINED = "und"

_ALPHABET_SIZE = 256
_MAX_CONTEXT_BYTES = 6
_BLOCK_BYTES = 2**20
# Round costs to multiples of this many bits so that totals do not depend on summation order.
_PRECISION = 2.0**-20


class ContextTree:
    """Static gram counts for one language. Every suffix of a gram must also be present."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(grams)
        self._grams = grams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, starts, self._kinds = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, starts)
        # An escape excludes a context's bytes, so sum their counts in the next shorter context.
        suffixes = _gram_suffixes(
            self._grams, np.maximum(_gram_sizes(self._grams) - 1, 1)
        )
        self._ruled_out = np.add.reduceat(
            self._counts[_search_sorted(self._grams, suffixes)[0]], starts
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, given the preceding bytes."""
        sizes = _gram_sizes(grams)
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams), np.int64)
        is_uncoded = np.ones(len(grams), bool)
        for size in range(sizes.max(), 0, -1):
            active_idx = np.flatnonzero(is_uncoded & (sizes >= size))
            gram = _gram_suffixes(grams[active_idx], size)
            node, has_context = _search_sorted(self._contexts, gram >> 8)
            active_idx = active_idx[has_context]
            gram = gram[has_context]
            node = node[has_context]
            gram_idx, has_gram = _search_sorted(self._grams, gram)
            escapes = self._kinds[node]
            total = self._totals[node] - excluded_counts[active_idx] + escapes
            bits[active_idx] += np.log2(
                total / np.where(has_gram, self._counts[gram_idx], escapes)
            )
            excluded_counts[active_idx] = self._ruled_out[node]
            is_uncoded[active_idx[has_gram]] = False
        bits[is_uncoded] += np.log2(max(_ALPHABET_SIZE - self._kinds[0], 1))
        return np.round(bits / _PRECISION) * _PRECISION


@dataclass(frozen=True)
class LanguageModel:
    """One context tree of depth ``order`` per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @frugal
    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text in each language."""
        data, offsets = flatten_bytes(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start, grams in _iter_gram_blocks(data, offsets, self.order):
            bounds = np.clip(offsets - start, 0, len(grams))
            rows = np.flatnonzero(np.diff(bounds))
            encoded = pa.array(grams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            index = encoded.indices.to_numpy().astype(int)
            for column, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(distinct).take(index)
                bits[rows, column] += np.add.reduceat(costs, bounds[rows])
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 2**20
) -> LanguageModel:
    """Train a PPM model on ``text`` for each ``lang``, using contexts of up to ``order`` bytes.

    All rows are counted in full, including duplicates. Rows without a language or text are ignored,
    so empty input gives a model with no languages. The model is sent to every task, so it is capped
    at ``max_grams`` counts: each language gets an equal quota and keeps its most frequent grams.
    Raises ``ValueError`` if ``max_grams`` is too small for the number of languages.
    """
    if not 0 <= order <= _MAX_CONTEXT_BYTES:
        raise ValueError(f"order must be between 0 and {_MAX_CONTEXT_BYTES}")
    labelled_docs = docs.select(
        col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    ).filter(col("lang").isNotNull())
    sentinels = array(
        *[lit(1 << 8 * size).cast("long") for size in range(1, order + 2)]
    )
    suffixes = transform(
        F.filter(sentinels, lambda sentinel: sentinel <= col("gram")),
        lambda sentinel: col("gram") % sentinel + sentinel,
    )
    counts = (
        labelled_docs.mapInArrow(
            partial(_count_grams, order), "lang string, gram long, count long"
        )
        .select("lang", explode(suffixes).alias("gram"), "count")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    with working_folder(docs.sparkSession) as folder:
        pruned_counts = _prune_rare_grams(stored(counts, folder), max_grams).toArrow()
    trees = {}
    for lang in sorted(pc.unique(pruned_counts["lang"]).to_pylist()):
        lang_counts = pruned_counts.filter(pc.equal(pruned_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full ``text``.

    ``score`` is the posterior probability of the predicted language under a uniform prior. Ties go
    to the language name that sorts first. A text that is null or has no letters gets ``und``, score
    0 and null ``bits_per_byte``, as does every text if the model has no languages. Rows are scored
    independently, so duplicate rows get the same result and empty input gives empty output. Input
    columns are preserved unless an added column has the same name.
    """
    configure_text_session(docs.sparkSession)

    @arrow_udf("array<double>")
    def code_lengths(texts: pa.Array) -> pa.Array:
        return pa.array(model.code_lengths(texts).tolist(), pa.list_(pa.float64()))

    text = text_or_empty()
    bits_col = unique_column_name(docs, "bits")
    min_bits = array_min(bits_col)
    has_prediction = text.rlike(r"\p{L}") & min_bits.isNotNull()
    languages = lit(list(model.trees)).cast("array<string>")
    best_lang = get(languages, array_position(bits_col, min_bits).cast("int") - 1)
    normalizer = let(
        min_bits,
        lambda minimum: aggregate(
            bits_col, lit(0.0), lambda acc, bits: acc + 2 ** (minimum - bits)
        ),
    )
    predictions = {
        "lang_pred": when(has_prediction, best_lang).otherwise(UNDETERMINED),
        "score": when(has_prediction, 1 / normalizer).otherwise(0.0),
        "bits_per_byte": when(has_prediction, min_bits / octet_length(text)),
    }
    scored_docs = with_column_once(docs, bits_col, code_lengths(text.cast("binary")))
    return scored_docs.withColumns(predictions).drop(bits_col)


def _prune_rare_grams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep all unigrams, plus the longer grams frequent enough to fit in the language's quota.

    A gram is never more frequent than its suffixes, so they are always retained with it.
    """
    lang_quota = max_grams // max(counts.select("lang").distinct().count(), 1)
    if lang_quota < _ALPHABET_SIZE:
        raise ValueError(f"max_grams={max_grams} is too small for this many languages")
    count_window = Window.partitionBy("lang").orderBy(desc("count"))
    thresholds = (
        counts.groupBy("lang", "count")
        .agg(F.count("*").alias("grams"))
        .withColumn(
            "fits", F.sum("grams").over(count_window) <= lang_quota - _ALPHABET_SIZE
        )
        .groupBy("lang")
        .agg(F.min(when(col("fits"), col("count"))).alias("floor"))
    )
    is_single_byte = col("gram") < 2 * _ALPHABET_SIZE
    # Safe to broadcast: there is one row per language, and the language count was checked above.
    joined = counts.join(broadcast(thresholds), "lang")
    return joined.filter(is_single_byte | (col("count") >= col("floor")))


def _count_grams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, grams in _iter_gram_blocks(*flatten_bytes(texts), order):
                gram, count = pc.value_counts(pa.array(grams)).flatten()
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(gram)), "gram": gram, "count": count}
                )
    release_memory()


def _iter_gram_blocks(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's offset and the gram ending at each byte. Grams never span two texts."""
    padded = np.pad(data, (order, 0))
    for start in range(0, len(data), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(data))
        grams = np.ones(end - start, np.int64)
        for lag in range(order + 1):
            grams <<= 8
            grams |= padded[start + lag : end + lag]
        for depth in range(order):
            head_idx = offsets[:-1] + depth
            head_idx = (
                head_idx[
                    (head_idx < offsets[1:]) & (start <= head_idx) & (head_idx < end)
                ]
                - start
            )
            grams[head_idx] = _gram_suffixes(grams[head_idx], depth + 1)
        yield start, grams


def _gram_sizes(grams: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        1 << 8 * np.arange(1, _MAX_CONTEXT_BYTES + 2), grams, "right"
    )


def _gram_suffixes(grams: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    sentinel = 1 << 8 * size
    return grams & (sentinel - 1) | sentinel


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's index in a sorted array and a mask of which targets were found."""
    index = np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
    return index, sorted_values[index] == targets
