"""The operators of this subpackage applied to a folder of tables.

Tables are Parquet files ``<tables_dir>/<name>.parquet``: ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordscale.llm import (
    archives,
    bpe,
    clustering,
    decontamination,
    groups,
    infilling,
    line_dedup,
    quality,
    shingle_join,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from ordscale.session import materialize, run_folder

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many stand in benchmark passages, and of which items."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return decontamination.contamination_digest(found)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    stats = materialize(quality.document_statistics(_table(spark, tables_dir, "documents")), spark, "statistics")
    model = quality.fit_quality_trees(stats, _table(spark, tables_dir, "labels"))
    return quality.judge_documents(stats, model)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as searchable token files and list the documents read back from them."""
    path = run_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.read_documents(spark, path)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), decode=True)
    return bpe.encoding_digest(encoded)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, a third of all."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out labels."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels"), ~held_out())
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand in an earlier place, up to one edited character."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


#: Verdicts by host and beginning of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 75 % common five-word shingles."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"))


def documents_with_moved_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in a middle, with digests of the new and the rebuilt text."""
    return infilling.infilling_digest(infilling.fill_in_middle(_table(spark, tables_dir, "documents")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``, its distance to the centroid, and the sums of those."""
    return clustering.cluster_digest(clustering.cluster_vectors(_table(spark, tables_dir, "embeddings")))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"))


def converted_pages(spark: SparkSession, arc_path: str) -> DataFrame:
    """Convert archived pages to WARC and list the records read back from it.

    Every page's id stands in its HTTP header ``X-Page-Id``.  Of equal pages the
    one with the smallest id is kept, and the others refer to it.
    """
    path = run_folder(spark, "warc")
    page_id = F.regexp_extract(F.col("http_headers").cast("string"), r"X-Page-Id: (-?\d+)", 1).cast("long")
    archives.convert_arc(spark, arc_path, path, order=page_id)
    records = archives.read_warc(spark, path, payloads=False).select(
        page_id.alias("page_id"), "record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"
    )
    records = materialize(records, spark, "warc-records")
    revisits = records.where("record_type = 'revisit'")
    copies = revisits.groupBy("refers_to").agg(F.count("*").alias("copies"))
    kept = records.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    kept = materialize(copies.join(kept, "refers_to"), spark, "kept-pages")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return (
        records.where("record_type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to"))
        .union(groups.join_groups(revisits, kept, "refers_to", "copies").select(*columns, "first_page"))
    )
