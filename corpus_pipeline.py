"""Build packed training sequences from raw documents: filter, deduplicate lines and documents, mix, and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, regardless of their names. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from lakesync.functions.columns import column, columns_except, quote_identifiers
from lakesync.llm.fertility import evaluate_fertility
from lakesync.llm.jobs import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    TRAINING_VOCABULARY,
    load_fertility_vocabularies,
    read_documents,
)
from lakesync.llm.line_dedup import dedup_lines
from lakesync.llm.mixing import mix_sources, tempered_weights
from lakesync.llm.packing import tokenize_into_pieces, pack_pieces
from lakesync.llm.similarity_join import drop_near_duplicates
from lakesync.llm.vocabulary import load_vocabulary
from lakesync.session import build_session
from lakesync.sources.scratch import ScratchDirectory


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and fall within their tokenizer fertility bands.

    Null and blank texts are dropped. A null language falls back to the script, and duplicate rows get the same result.
    """
    return _apply_preserving_columns(
        docs,
        lambda df: evaluate_fertility(df, load_fertility_vocabularies()).filter("kept"),
        "lang",
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a lower ID and recompute ``n_chars``, keeping every row.

    Null texts and texts with no remaining lines become empty strings. Rows with a null ID keep all their lines.
    """
    return _apply_preserving_columns(docs, dedup_lines).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Rows with a null ID are always kept.

    Texts without words form a single cluster, so duplicates emptied by line deduplication are dropped here.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents for the training mix, applying square-root downweighting to sources above the mean size.

    The output is ordered by slot. A null source is treated as a separate source, and duplicate rows each take a slot.
    """
    weights = tempered_weights(docs)
    return _apply_preserving_columns(
        docs,
        lambda df: mix_sources(df, weights).filter("selected").orderBy("slot"),
        "source",
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed pieces with their token ``ids`` and positions. A null or empty text yields a single EOS token.

    Use :func:`lakesync.llm.packing.assemble_sequences` to combine the pieces into one row per sequence.
    """
    pieces_df = tokenize_into_pieces(
        docs, load_vocabulary(TRAINING_VOCABULARY), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate results to shared storage as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir)).rows
        # Packing checkpoints its pieces, so its result does not depend on the scratch directory.
        return packing_stage(spark, docs, sf_dir)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *required_columns: str
) -> DataFrame:
    """Apply ``transform`` and restore the columns of ``docs``. Only ``text`` can be overwritten by its output."""
    passthrough_struct = struct(
        *quote_identifiers(columns_except(docs, ["text"]))
    ).alias("own")
    result_df = transform(
        docs.select("doc_id", "text", *required_columns, passthrough_struct)
    )
    return result_df.select(
        *(
            name if name == "text" else column(name, "own").alias(name)
            for name in docs.columns
        )
    )


def main() -> None:
    """Run the pipeline from the command line and write its result as Parquet."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
