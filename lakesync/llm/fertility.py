"""Text quality rules based on fertility metrics from public tokenizers.

Tokenization exposes low-quality text: garbled text splits into very short tokens or raw bytes, while menus, filler
and repeated words have low token diversity. Typical values depend on the language and script, so an
acceptance band is fitted to the corpus for each, and texts outside a band are rejected. Scripts with too few texts
to fit a band fall back to a fixed baseline.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    hypot,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from lakesync.llm.arrays import (
    WHITESPACE,
    WordBatch,
    owners,
    split_lines,
    totals,
    arrow_to_numpy,
)
from lakesync.llm.documents import private_name, with_text_metrics
from lakesync.llm.vocabulary import Vocabulary
from lakesync.operators.skew import join_lookup
from lakesync.sources.scratch import materialize

# Base rule thresholds: minimum word count and maximum percentage of words in n-grams repeated within a text.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Unicode scripts that have their own bands.
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han".split()

# Maximum number of bands to broadcast before falling back to a shuffle join.
_MAX_BROADCAST_BANDS = 20_000


@dataclass(frozen=True)
class BandTolerance:
    """Allowed deviation of a metric from its language's median before a text is rejected.

    The band extends ``below`` and ``above`` the median, or ``spreads`` interquartile ranges if that is wider.
    Short texts have higher sampling variance, so ``noise / sqrt(tokens)`` is added in quadrature.
    """

    below: float
    above: float
    noise: float
    spreads: float = 3.0


TOLERANCES = {
    "chars_per_token": BandTolerance(below=0.5, above=2.5, noise=6.0),
    "fallback_share": BandTolerance(below=1.0, above=0.15, noise=1.0),
    "token_entropy": BandTolerance(below=0.45, above=3.0, noise=12.0),
}

# Prose baselines per script for SentencePiece and byte-level BPE, as (min characters per token,
# max byte fallback share, min entropy, max entropy). The ranges are wide because they must cover
# every language in a script. 'Other' represents prose in scripts that the vocabularies encode as raw bytes.
SCRIPT_BASELINES = {
    "Latin": {"pieces": (1.1, 0.1, 5.3, 8.0), "bytes": (0.8, 0.5, 5.1, 8.0)},
    "Cyrillic": {"pieces": (1.2, 0.1, 5.0, 8.0), "bytes": (0.7, 0.6, 4.0, 8.0)},
    "Greek": {"pieces": (0.8, 0.2, 4.0, 8.0), "bytes": (0.7, 0.7, 4.4, 8.0)},
    "Arabic": {"pieces": (0.8, 0.2, 4.0, 8.0), "bytes": (0.7, 0.8, 4.3, 8.0)},
    "Hebrew": {"pieces": (0.8, 0.2, 3.8, 8.0), "bytes": (0.6, 0.9, 3.5, 8.0)},
    "Devanagari": {"pieces": (0.7, 0.2, 4.0, 8.0), "bytes": (0.5, 1.0, 3.1, 8.0)},
    "Bengali": {"pieces": (0.7, 0.3, 4.0, 8.0), "bytes": (0.4, 1.0, 2.7, 8.0)},
    "Tamil": {"pieces": (0.7, 0.3, 4.0, 8.0), "bytes": (0.3, 1.0, 2.4, 8.0)},
    "Thai": {"pieces": (0.8, 0.1, 4.0, 8.0), "bytes": (0.4, 1.0, 2.4, 8.0)},
    "Hangul": {"pieces": (0.6, 0.4, 4.0, 8.0), "bytes": (0.3, 1.0, 4.5, 8.0)},
    "Hiragana": {"pieces": (0.7, 0.4, 4.0, 8.0), "bytes": (0.6, 0.8, 5.0, 8.0)},
    "Katakana": {"pieces": (0.7, 0.4, 3.7, 8.0), "bytes": (0.6, 0.8, 4.5, 8.0)},
    "Han": {"pieces": (0.5, 0.5, 3.3, 8.0), "bytes": (0.3, 1.0, 5.0, 8.0)},
    "Other": {"pieces": (0.3, 1.0, 2.3, 6.0), "bytes": (0.3, 1.0, 2.3, 3.5)},
}
_MAX_CHARS_PER_TOKEN = 4.5


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    tolerances: Mapping[str, BandTolerance] = TOLERANCES,
    keep_text: bool = True,
) -> DataFrame:
    """Compute document metrics once, fit bands to them, and add the columns from :func:`apply_bands`.

    The metrics are checkpointed before fitting; set ``keep_text=False`` to avoid storing the text.

    Texts are never truncated. Null or blank text is rejected, a null language falls back to the
    script, and the ID is not read. Duplicate rows get the same result, and band boundaries are inclusive.
    Empty input produces empty output, and output columns overwrite input columns of the same name.
    """
    metrics_df = measure_fertility(docs, vocabularies)
    metrics_df = materialize(metrics_df if keep_text else metrics_df.drop("text"))
    return apply_bands(metrics_df, fit_bands(metrics_df), tolerances)


def measure_fertility(
    docs: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Add the ``BASE_COUNTS`` columns, ``base_failed``, the dominant ``script``, and ``fertility`` per vocabulary.

    ``fertility.<name>`` holds token metrics computed on words, excluding whitespace: ``n_tokens``,
    ``chars_per_token``, ``fallback_share`` (fraction of raw byte tokens) and ``token_entropy``. The last is Renyi
    collision entropy in bits, which unlike Shannon entropy does not grow with text length.

    Null or blank text gets zero for every metric and fails the base rules. Rows are processed independently.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = WordBatch(texts)
        counts = _compute_base_counts(texts, words)
        by_vocabulary = [
            _compute_fertility(words, counts["word_chars"], vocabulary)
            for vocabulary in vocabularies.values()
        ]
        fertility = pa.StructArray.from_arrays(by_vocabulary, list(vocabularies))
        return {**counts, "script": _detect_scripts(words), "fertility": fertility}

    metrics_ddl = (
        f"struct<n_tokens: long, {', '.join(f'{name}: double' for name in TOLERANCES)}>"
    )
    fertility_ddl = f"fertility struct<{', '.join(f'{name}: {metrics_ddl}' for name in vocabularies)}>"
    schema = ", ".join(
        [*(f"{name} long" for name in BASE_COUNTS), "script string", fertility_ddl]
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_text_metrics(docs, compute_metrics, schema).withColumn(
        "base_failed", expr(failure_condition)
    )


def fit_bands(metrics_df: DataFrame, min_documents: int = 30) -> DataFrame:
    """Compute each metric's ``quartiles`` per ``scope``: either a script or a script and ``lang`` pair.

    Uses all texts that pass the base rules, deduplicated. Scopes with fewer than ``min_documents`` are omitted.
    Metrics are rounded to two decimals to keep the exact percentile state small at any corpus size.
    """
    passed_df = metrics_df.filter("NOT base_failed").select(
        array(*_scope_columns(metrics_df)).alias("scopes"), "fertility"
    )
    scoped_df = passed_df.distinct().select(
        explode(array_compact("scopes")).alias("scope"), "fertility"
    )
    quartiles = [
        percentile(F.round(value, 2), [0.25, 0.5, 0.75]).alias(name)
        for name, (_, value) in _metric_columns(metrics_df).items()
    ]
    bands_df = scoped_df.groupBy("scope").agg(
        count("*").alias("documents"), struct(*quartiles).alias("quartiles")
    )
    return materialize(bands_df.filter(col("documents") >= min_documents))


def apply_bands(
    metrics_df: DataFrame,
    bands_df: DataFrame,
    tolerances: Mapping[str, BandTolerance] = TOLERANCES,
) -> DataFrame:
    """Add ``outside_bands``, the names of a text's out-of-range metrics, and the ``kept`` flag.

    Each text is checked against its language's band, or its script's if the language is null or has no band. If
    neither exists, its script's range in ``SCRIPT_BASELINES`` is used, widened by the tolerances; a vocabulary not
    listed there uses the span of both ranges. A text is kept if it passes the base rules and is within all bands.
    """
    can_broadcast = bands_df.count() <= _MAX_BROADCAST_BANDS
    quartile_cols = []
    for scope in _scope_columns(metrics_df):
        join_key, name = private_name("scope"), private_name("quartiles")
        keyed_df = metrics_df.withColumn(join_key, scope)
        lookup_df = bands_df.select("scope", "quartiles").toDF(join_key, name)
        metrics_df = (
            keyed_df.join(broadcast(lookup_df), join_key, "left")
            if can_broadcast
            else join_lookup(keyed_df, lookup_df, join_key)
        ).drop(join_key)
        quartile_cols.append(name)

    checks = []
    for name, (vocabulary, value) in _metric_columns(metrics_df).items():
        if tolerance := tolerances.get(metric := name.removeprefix(f"{vocabulary}_")):
            baseline_quartiles = array_repeat(
                _clamp_to_baseline(value, vocabulary, metric), 3
            )
            quartiles = coalesce(
                *(col(col_name)[name] for col_name in quartile_cols), baseline_quartiles
            )
            n_tokens = col("fertility")[vocabulary]["n_tokens"]
            checks.append(
                when(_is_outside_band(value, quartiles, n_tokens, tolerance), name)
            )
    failed_metrics = array_compact(array(*checks)).cast("array<string>")
    result_df = metrics_df.withColumn("outside_bands", failed_metrics).drop(
        *quartile_cols
    )
    return result_df.withColumn(
        "kept", expr("NOT base_failed AND size(outside_bands) = 0")
    )


def _scope_columns(metrics_df: DataFrame) -> list[Column]:
    language = col("lang").cast("string") if "lang" in metrics_df.columns else lit(None)
    return [concat("script", lit("/"), language), col("script")]


def _metric_columns(metrics_df: DataFrame) -> dict[str, tuple[str, Column]]:
    """Map each ``<vocabulary>_<metric>`` to its vocabulary name and metric column."""
    return {
        f"{vocabulary}_{metric}": (vocabulary, col("fertility")[vocabulary][metric])
        for vocabulary in metrics_df.schema["fertility"].dataType.names
        for metric in TOLERANCES
    }


def _clamp_to_baseline(value: Column, vocabulary: str, metric: str) -> Column:
    """Clamp ``value`` to the ``SCRIPT_BASELINES`` range for the text's script."""
    map_entries = []
    for script, baselines in SCRIPT_BASELINES.items():
        min_chars, max_fallback, min_entropy, max_entropy = zip(
            *(
                [baselines[vocabulary]]
                if vocabulary in baselines
                else baselines.values()
            )
        )
        low, high = {
            "chars_per_token": (min(min_chars), _MAX_CHARS_PER_TOKEN),
            "fallback_share": (0.0, max(max_fallback)),
            "token_entropy": (min(min_entropy), max(max_entropy)),
        }[metric]
        map_entries.append(f"'{script}', array({low}D, {high}D)")
    bounds = expr(f"map({', '.join(map_entries)})[script]")
    return least(greatest(value, bounds[0]), bounds[1])


def _is_outside_band(
    value: Column, quartiles: Column, n_tokens: Column, tolerance: BandTolerance
) -> Column:
    deviation = value - quartiles[1]
    min_margin = when(deviation < 0, tolerance.below).otherwise(tolerance.above)
    margin = greatest(min_margin, tolerance.spreads * (quartiles[2] - quartiles[0]))
    return F.abs(deviation) > hypot(
        margin, try_divide(lit(tolerance.noise), sqrt(n_tokens))
    )


def _compute_base_counts(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    lines, offsets = split_lines(texts)
    has_word = arrow_to_numpy(pc.match_substring_regex(lines, f"[^{WHITESPACE}]"))
    distinct_line_keys = np.unique(
        (owners(offsets) << 32 | arrow_to_numpy(lines.dictionary_encode().indices))[
            has_word
        ]
    )
    counts = (
        words.counts,
        words.total(pc.utf8_length(words.distinct)),
        words.total(pc.count_substring_regex(words.distinct, "[#*$%&|<>]")),
        totals(has_word, offsets)
        - np.bincount(distinct_line_keys >> 32, minlength=len(texts)),
        totals(words.in_repeated_window(REPEAT_WINDOW), words.bounds),
    )
    return dict(zip(BASE_COUNTS, counts))


def _detect_scripts(words: WordBatch) -> np.ndarray:
    """Return each text's dominant script by word count, or 'Other' if none of ``SCRIPTS`` occurs."""
    script_ids = np.zeros(len(words.distinct), np.int64)
    unmatched = np.arange(len(words.distinct))
    for script_id, name in enumerate(SCRIPTS, start=1):
        is_match = arrow_to_numpy(
            pc.match_substring_regex(words.distinct.take(unmatched), rf"\p{{{name}}}")
        )
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    names = np.array(["Other", *SCRIPTS])
    script_counts = np.bincount(
        words.owners * len(names) + script_ids[words.codes],
        minlength=len(words.counts) * len(names),
    )
    return names[
        (script_counts.reshape(-1, len(names)) * (names != "Other")).argmax(axis=1)
    ]


def _compute_fertility(
    words: WordBatch, n_chars: np.ndarray, vocabulary: Vocabulary
) -> pa.StructArray:
    word_tokens = vocabulary.encode_words(words.distinct).take(words.codes)
    token_ids = arrow_to_numpy(word_tokens.values)
    offsets = arrow_to_numpy(word_tokens.offsets)[words.bounds].astype(np.int64)
    n_tokens = np.diff(offsets)
    distinct_token_keys, frequencies = np.unique(
        owners(offsets) << 32 | token_ids, return_counts=True
    )
    collision_counts = np.bincount(
        distinct_token_keys >> 32, frequencies * (frequencies - 1), len(n_tokens)
    )
    metrics = (
        n_chars / np.maximum(n_tokens, 1),
        totals(vocabulary.is_fallback[token_ids], offsets) / np.maximum(n_tokens, 1),
        np.log2((n_tokens * (n_tokens - 1) + 1) / (collision_counts + 1)),
    )
    return pa.StructArray.from_arrays([n_tokens, *metrics], ["n_tokens", *TOLERANCES])
