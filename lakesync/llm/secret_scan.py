"""Credential detection in text, using known patterns and a randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained on
labelled samples. A token is reported if it is much more likely under the first model than under the second.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    date_from_unix_date,
    elt,
    explode,
    get,
    initcap,
    left,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    sha2,
    split,
    substr,
    translate,
    unhex,
    upper,
    xxhash64,
)

from lakesync.llm.arrays import arrow_to_numpy
from lakesync.llm.documents import text_column, with_text_metrics

SECRETS = "secrets"

# Maps each kind to a regex whose last group captures the secret, and the minimum length of that group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# The kind assigned to spans detected by the randomness model.
RANDOM = "random"

# Token characters, grouped by class. A space marks the start of a token.
_CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Maps each byte to its alphabet index. Bytes outside the alphabet are treated as spaces.
_BYTE_TO_ALPHABET_INDEX = bytes(
    max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)
)

# Weights of the trigram, bigram and character class models, in that order.
_INTERPOLATION_WEIGHTS = (0.45, 0.3, 0.25)

# Words that are common in source code identifiers but may be missing from a prose corpus.
_CODE_WORDS = """
    abstract access account adapter add address application array attribute authentication backup base buffer
    build builder button cache callback change check class client column command component config configuration
    connection container content context controller count create current customer data database default delete
    document element enable error event exception factory field file filter format function get group handler
    header helper http id image index input instance interface item java json key layout length library list
    listener load local log manager map max message method model module name network node number object option
    output package page parse path policy process project property provider public query queue read record
    repository request resource response result retry schema security server service session set size source
    start state status storage stream string system table task test thread time timeout type update url user
    util value version view window worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios in bits (random string vs. identifier) for each character given the previous two."""

    bits: np.ndarray

    def log_likelihood_ratio(self, token: str) -> float:
        """Return the evidence in bits that ``token`` is random. It may contain only letters, digits and ``+/_-``."""
        codes = [_ALPHABET.index(character) for character in f"  {token}"]
        return float(self.bits[codes[:-2], codes[1:-1], codes[2:]].sum())

    def score_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and :meth:`log_likelihood_ratio` of every token in ``text``."""
        codes = np.frombuffer(
            f"  {text} ".encode("ascii", "replace").translate(_BYTE_TO_ALPHABET_INDEX),
            np.uint8,
        )
        in_token = codes > 0
        boundaries = np.flatnonzero(in_token[1:-1] != in_token[2:])
        bits = self.bits[codes[:-2] * in_token[1:-1], codes[1:-1], codes[2:]]
        return (
            boundaries[::2],
            boundaries[1::2],
            np.add.reduceat(bits, boundaries, dtype=float)[::2],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on rows with a ``token`` and an ``is_random`` label.

    Rows with nulls and characters outside the alphabet are skipped. Regardless of the sample count, the driver
    collects at most two counts per trigram of the 67-character alphabet. With no samples, every ratio is zero.
    """
    trigrams = regexp_extract_all(
        concat(lit("  "), "token"), lit(f"(?=([{re.escape(_ALPHABET)}]{{3}}))")
    )
    trigrams_df = samples.filter("is_random IS NOT NULL").select(
        col("is_random").cast("int"), explode(trigrams)
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    for label, trigram, count in zip(
        *trigrams_df.groupBy(*trigrams_df.columns)
        .count()
        .toArrow()
        .to_pydict()
        .values()
    ):
        counts[(label, *map(_ALPHABET.index, trigram))] = count
    identifier_log_probs, random_log_probs = map(_log_probabilities, counts)
    return RandomnessModel((random_log_probs - identifier_log_probs).astype(np.float32))


def generate_training_samples(
    docs: DataFrame, sample_documents: int = 200, code_names: int = 10_000
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Negative samples are identifiers in common naming styles, built from source code words and from words in about
    ``sample_documents`` documents (with known secret patterns removed). Each is paired with a hash-derived random
    string as a positive sample.
    """
    sample_interval = max(1, docs.count() // sample_documents)
    secret_pattern = "|".join(
        f"(?:{pattern})" for pattern, _ in SECRET_PATTERNS.values()
    )
    words = regexp_extract_all(
        regexp_replace(text_column(docs), secret_pattern, " "),
        lit(f"({_TOKEN_CHARACTER}+)"),
    )
    phrases = regexp_extract_all(array_join(words, " "), lit(r"\G(\S++ \S++ \S++) ?"))
    prose_phrases = docs.filter(
        xxhash64("doc_id", "text") % sample_interval == 0
    ).select(explode(phrases).alias("phrase"))

    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        get(code_words, pmod(F.hash("id", lit(position)), len(_CODE_WORDS)))
        for position in range(3)
    ]
    code_phrases = docs.sparkSession.range(code_names, numPartitions=1).select(
        concat_ws(" ", *sampled_words)
    )

    phrase = col("phrase")
    sample_pair = posexplode(
        array(_to_identifier(phrase), _to_random_string(phrase))
    ).alias("place", "token")
    return (
        prose_phrases.union(code_phrases)
        .select(sample_pair)
        .selectExpr("token", "place = 1 AS is_random")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    base_length: int = 20,
    min_bits: float = 16.0,
) -> DataFrame:
    """Add ``secrets``: the spans (``kind``, ``start``, ``end``) in code points, end exclusive, ordered by start.

    Spans cover matches of ``SECRET_PATTERNS`` and, with kind ``random``, any token that scores at least ``min_bits``,
    however short. Tokens longer than ``base_length`` must score ``min_bits`` per ``base_length`` characters. Spans of
    different kinds may overlap; those with the same start follow ``SECRET_PATTERNS`` order, with ``random`` last.

    Each row is scanned independently and in full, including very long rows, duplicates and rows with a null id.
    Null or empty text has no spans. Empty input gives empty output. An existing ``secrets`` column is overwritten.
    """

    def find_pattern_spans(kind: str, text: str) -> Iterator[tuple[str, int, int]]:
        pattern, min_length = SECRET_PATTERNS[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, *match.span()

    def find_random_spans(text: str) -> Iterator[tuple[str, int, int]]:
        starts, ends, bits = model.score_tokens(text)
        for token_index in np.flatnonzero(
            bits >= min_bits * np.maximum(ends - starts, base_length) / base_length
        ):
            yield RANDOM, int(starts[token_index]), int(ends[token_index])

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        spans_by_row: list[list] = [[] for _ in range(len(texts))]
        for kind, (pattern, _) in SECRET_PATTERNS.items():
            for row in np.flatnonzero(
                arrow_to_numpy(pc.match_substring_regex(texts, pattern))
            ):
                spans_by_row[row] += find_pattern_spans(kind, texts[row].as_py())
        for spans, text in zip(spans_by_row, texts.to_pylist()):
            spans += find_random_spans(text)
        return {
            SECRETS: [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]
        }

    return with_text_metrics(
        docs, scan_batch, f"{SECRETS} array<struct<kind: string, start: int, end: int>>"
    )


def _log_probabilities(triples: np.ndarray) -> np.ndarray:
    """Convert trigram counts to log2 probabilities.

    Interpolates with the bigram and character class models so that unseen words are not classified as random.
    """

    def smooth(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (counts + prior) / (counts.sum(axis=-1, keepdims=True) + 1)

    membership = np.array(
        [
            [character in members for members in _CHARACTER_CLASSES]
            for character in _ALPHABET
        ],
        float,
    )
    bigram_counts = triples.sum(axis=0)
    class_transitions = smooth(
        membership.T @ bigram_counts @ membership, 1 / len(_CHARACTER_CLASSES)
    )
    class_model = (
        membership @ class_transitions @ (membership / membership.sum(axis=0)).T
    )
    bigram_model = smooth(bigram_counts, class_model)
    return np.log2(
        sum(
            weight * model
            for weight, model in zip(
                _INTERPOLATION_WEIGHTS,
                (smooth(triples, bigram_model), bigram_model, class_model),
            )
        )
    )


def _to_identifier(phrase: Column) -> Column:
    lower = F.lower(phrase)
    pascal = replace(initcap(phrase), lit(" "))
    snake = translate(lower, " ", "_")
    checksum = crc32(phrase.cast("binary"))
    styles = [
        snake,
        upper(snake),
        translate(lower, " ", "-"),
        translate(phrase, " ", "/"),
        replace(phrase, lit(" ")),
        upper(pascal),
        pascal,
        concat(left(lower, lit(1)), substr(pascal, lit(2))),
        concat(pascal, checksum % 100),
        concat_ws("_", snake, checksum),
        repeat(substr(lit("---___/xX0"), checksum % 10 + 1, lit(1)), 12),
        concat_ws(
            "-", date_from_unix_date(checksum % 25_000), translate(lower, " ", "-")
        ),
    ]
    return _choose_by_hash(styles, phrase)


def _to_random_string(phrase: Column) -> Column:
    digest = sha2(phrase, 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    alnum = translate(base64, "+/", "")
    styles = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        F.lower(alnum),
    ]
    return left(_choose_by_hash(styles, phrase), lit(24))


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return elt(pmod(F.hash(seed), len(choices)) + 1, *choices)
