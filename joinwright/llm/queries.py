"""Corpus queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwright.llm import (
    alignment,
    fingerprints,
    licenses,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    ranked_search,
    repeated_passages,
    sentencepiece,
    toxicity,
    warc,
)
from joinwright.session import new_work_dir

#: Session setting with the secret key of pseudonyms; set it for real data.
PSEUDONYM_KEY = "spark.joinwright.pseudonymKey"


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors once, since their Python workers import it."""
    package = Path(__file__).resolve().parents[1]
    name = f"{package.name}-workers.zip"
    if any(path.endswith(name) for path in spark.sparkContext.listFiles):
        return
    # The driver serves this file to the executors; nobody else reads it.
    archive = Path(tempfile.mkdtemp(prefix="package-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table(spark, sf_dir, "documents")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The session's key, or a published one that hides nothing from its readers."""
    return spark.conf.get(PSEUDONYM_KEY, "public-key-for-trials").encode()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of at most 2048, with a digest of each piece."""
    return packing.packed_digests(_documents(spark, sf_dir))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat passages of earlier ones, and a digest of the rest."""
    return repeated_passages.passage_report(_documents(spark, sf_dir))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints.edit_report(_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.quality_report(_documents(spark, sf_dir))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a web archive record, read the archive back and describe its records."""
    folder = new_work_dir(spark, "archive")
    warc.write_archive(_table(spark, sf_dir, "pages"), folder, date="2026-01-01T00:00:00Z")
    return warc.archive_index(spark, folder)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(_documents(spark, sf_dir), pseudonym_key(spark), counted_as="n_replaced")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, sf_dir)).select("doc_id", "group_id")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = toxicity.labelled_sample(docs, _table(spark, sf_dir, "labels"), ~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(sample, label="label"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, decoded again as a check."""
    return sentencepiece.encoded(_documents(spark, sf_dir))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.license_notices(_documents(spark, sf_dir))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are."""
    return alignment.alignment_report(_documents(spark, sf_dir), alignment.load_pair())


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranked_search.ranked_documents(_documents(spark, sf_dir), _table(spark, sf_dir, "benchmark"))
