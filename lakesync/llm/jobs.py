"""Predefined jobs that each apply one operator to a whole table in ``data_dir`` and return row-level results.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding), and load their vocabularies from ``$TOKENIZER_DIR``. Output texts are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from lakesync.jobs.workspace import Workspace
from lakesync.llm.arrays import WHITESPACE
from lakesync.llm.fertility import BASE_COUNTS, evaluate_fertility
from lakesync.llm.impact_search import (
    build_impact_index,
    quantize_embeddings,
    search_top_k,
)
from lakesync.llm.line_crf import score_quality, train_line_crf
from lakesync.llm.line_dedup import dedup_lines
from lakesync.llm.mixing import mix_sources, tempered_weights
from lakesync.llm.packing import tokenize_into_pieces, pack_pieces
from lakesync.llm.prefix_counts import longest_prefix, token_count, with_prefix_counts
from lakesync.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM,
    SECRETS,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from lakesync.llm.similarity_join import similarity_clusters
from lakesync.llm.substring_dedup import dedup_substrings
from lakesync.llm.vocabulary import Vocabulary, load_vocabulary

# Vocabulary, end-of-document token id and sequence length (in tokens) of the model to be trained.
TRAINING_VOCABULARY = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024

# Per-document token limit that token counts are checked against.
TOKEN_LIMIT = 512

# Typical size of a Parquet row group, which cannot be split across tasks.
_SPLIT_BYTES = 128 << 20


def load_fertility_vocabularies() -> dict[str, Vocabulary]:
    """Load two independent vocabularies: SentencePiece with byte fallback, and a byte-level BPE."""
    return {
        "pieces": load_vocabulary("piece_bpe_32k.model"),
        "bytes": load_vocabulary(TRAINING_VOCABULARY),
    }


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core a file or a split."""
    workspace = Workspace(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    docs = workspace.input("documents")
    is_small = (
        workspace.input_bytes("documents") < num_cores * _SPLIT_BYTES
        and len(docs.inputFiles()) < num_cores
    )
    return docs.repartition(num_cores) if is_small else docs


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of the pattern-matched spans, and all spans."""
    docs = _read_document_columns(spark, data_dir)
    scanned = find_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter(SECRETS, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col(SECRETS)).alias("spans"),
        size(filter_spans(RANDOM)).cast("long").alias(f"n_{RANDOM}"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels. The rest are held out."""
    docs = _read_document_columns(spark, data_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    model = train_line_crf(
        docs, Workspace(spark, data_dir).input("labels").filter(~held_out)
    )
    predicted = expr("int(score >= 0.5) AS predicted")
    num_bad_lines = expr("size(filter(line_scores, good -> good < 0.5)) AS n_bad_lines")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, num_bad_lines
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's fertility bands, and report any failure reasons."""
    evaluated = evaluate_fertility(
        _read_document_columns(spark, data_dir, "lang"),
        load_fertility_vocabularies(),
        keep_text=False,
    )
    reasons = array_join("outside_bands", ",").alias("outside_bands")
    return evaluated.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        reasons,
        "script",
        "fertility.pieces.*",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_clusters(_read_document_columns(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in an earlier document, returning line counts and a digest of the remaining text."""
    cleaned = dedup_lines(_read_document_columns(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, and how many of its code points fit within ``TOKEN_LIMIT``."""
    return with_prefix_counts(
        _read_document_columns(spark, data_dir), load_vocabulary(TRAINING_VOCABULARY)
    ).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, returning word counts and a digest of the rest."""
    normalized_text = regexp_replace(
        btrim("text", lit(WHITESPACE)), r"\s{2,}|[\t-\r]", " "
    )
    cleaned = dedup_substrings(_read_document_columns(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights larger sources, or null if it is not included."""
    docs = _read_document_columns(spark, data_dir, "source")
    return mix_sources(docs, tempered_weights(docs)).drop("text")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 vectors by inner product for each vector whose id is divisible by 20."""
    vectors = quantize_embeddings(Workspace(spark, data_dir).input("embeddings"))
    return search_top_k(build_impact_index(vectors), vectors.filter("vec_id % 20 = 0"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized document pieces into sequences of ``SEQUENCE_LENGTH`` tokens and return each piece's position."""
    pieces = tokenize_into_pieces(
        _read_document_columns(spark, data_dir),
        load_vocabulary(TRAINING_VOCABULARY),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_document_columns(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *extra_columns)
