"""Jaccard similarity self-join of documents on word shingles, and near-duplicate removal.

Each group of exact duplicates is first reduced to one representative, regardless of its size. Similar pairs of
representatives are found and verified by :mod:`lakesync.llm.forest_search`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, row_number, struct

from lakesync.functions.columns import quote_identifiers
from lakesync.functions.comparison import is_orderable
from lakesync.llm.documents import (
    private_name,
    row_key,
    text_column,
    with_text_metrics,
    with_row_key,
)
from lakesync.llm.forest_search import (
    BRIDGE,
    DEGREE,
    PAIR,
    JoinSettings,
    filter_results_by_kind,
    search_forest,
)
from lakesync.operators.graph import connected_components
from lakesync.operators.skew import join_lookup
from lakesync.sources.scratch import ScratchDirectory, materialize


def similarity_clusters(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster similar documents, returning one row per ``doc_id`` with ``class_id``, ``n_links`` and ``copy_of``.

    ``class_id`` is the lowest id in the document's connected component. ``n_links`` is the number of other
    documents at or above the similarity threshold, including exact duplicates. ``copy_of`` is the lowest id with
    the same text.

    A text with fewer words than the shingle size forms a single shingle, so all null and blank texts match each
    other. Rows with a null id are ignored. Rows that share an id are treated as one document; if their texts
    differ, one is chosen by hash.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        members, search_results = _run_similarity_search(
            docs, settings, (DEGREE, BRIDGE), scratch
        )
        degrees = (
            filter_results_by_kind(DEGREE, search_results)
            .groupBy(col("a").alias("copy_of"))
            .agg(F.sum("b").alias("others"))
        )
        clusters = scratch.save(
            _assign_clusters(search_results).join(degrees, "copy_of")
        ).rows
        output_exprs = [
            "coalesce(class_id, copy_of) AS class_id",
            "copies - 1 + coalesce(others, 0) AS n_links",
        ]
        return materialize(
            join_lookup(members, clusters, "copy_of").selectExpr(
                "doc_id", *output_exprs, "copy_of"
            )
        )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return all similar pairs (``a`` < ``b``, ``similarity``) of distinct texts.

    Each text is identified by its lowest ``doc_id``. A group of n near duplicates produces up to n * n / 2 pairs;
    :func:`similarity_clusters` only counts them.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        return materialize(
            filter_results_by_kind(
                PAIR, _run_similarity_search(docs, settings, (PAIR,), scratch)[1]
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row for the lowest ``doc_id`` in each of the :func:`similarity_clusters`, plus all null-id rows."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        members, search_results = _run_similarity_search(
            docs, settings, (BRIDGE,), scratch
        )
        near_duplicates = _assign_clusters(search_results).filter("copy_of != class_id")
        canonical_docs = members.filter("doc_id = copy_of").join(
            near_duplicates, "copy_of", "left_anti"
        )
        canonical_docs = materialize(
            canonical_docs.select("doc_id", "text_hash", lit(True))
        )
    (keyed_docs, join_key), keep_col, row_number_col = (
        with_row_key(docs),
        private_name("stays"),
        private_name("place"),
    )
    order_cols = quote_identifiers(
        field.name
        for field in docs.schema
        if is_orderable(field.dataType) and field.name != "text"
    )
    dedup_window = Window.partitionBy(*join_key).orderBy(*order_cols)
    ranked_docs = keyed_docs.join(
        canonical_docs.toDF(*join_key, keep_col), join_key, "left"
    ).withColumn(row_number_col, row_number().over(dedup_window))
    return ranked_docs.filter(
        isnull("doc_id") | col(keep_col) & (col(row_number_col) == 1)
    ).drop(*join_key, keep_col, row_number_col)


def _assign_clusters(search_results: DataFrame) -> DataFrame:
    """Map each linked representative (``copy_of``) to the lowest id in its connected component (``class_id``)."""
    components = connected_components(
        filter_results_by_kind(BRIDGE, search_results).distinct()
    )
    clusters = join_lookup(
        components,
        components.groupBy("group").agg(F.min("node").alias("class_id")),
        "group",
    )
    return clusters.selectExpr("node AS copy_of", "class_id")


def _run_similarity_search(
    docs: DataFrame,
    settings: JoinSettings,
    kinds: tuple[int, ...],
    scratch: ScratchDirectory,
) -> tuple[DataFrame, ...]:
    """Return the document-to-representative mapping (``copy_of``) and the search results for the representatives."""
    texts = docs.select(*row_key(docs), text_column(docs).alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    signatures = with_text_metrics(
        texts, settings.forest.sign, "signature binary"
    ).selectExpr(
        "doc_id",
        "text_hash",
        # Exact duplicates are identified by both hashes, 128 bits in total.
        "xxhash64(text_hash, text) AS check",
        "octet_length(text) AS bytes",
        "signature",
    )
    signatures = scratch.save(signatures).rows
    content_hashes = signatures.groupBy("doc_id").agg(
        F.min(struct("text_hash", "check")).alias("content")
    )
    content_hashes = scratch.save(content_hashes).rows
    content_groups = content_hashes.groupBy("content").agg(
        F.min("doc_id").alias("copy_of"), count("*").alias("copies")
    )
    members = join_lookup(
        content_hashes,
        scratch.save(content_groups.filter("copies > 1")).rows,
        "content",
    ).selectExpr(
        "doc_id",
        "content.text_hash",
        "coalesce(copy_of, doc_id) AS copy_of",
        "coalesce(copies, 1) AS copies",
    )
    members = scratch.save(members).rows
    representatives = signatures.join(
        members.filter("doc_id = copy_of"), ["doc_id", "text_hash"]
    )
    representatives = scratch.save(
        representatives.select(
            "doc_id", "text_hash", "copies", "bytes", "signature"
        ).distinct()
    ).rows
    return members, search_forest(texts, representatives, settings, kinds, scratch)
