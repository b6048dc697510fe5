"""From raw documents to training batches, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
the documents table and ``folder`` holds the other tables, and returns what it
keeps of ``docs``; the last one returns the batches. Between stages the
documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postclusters.llm.language import UNKNOWN, fit_language, has_letters, language
from postclusters.llm.packing import pack
from postclusters.llm.pieces import count_pieces
from postclusters.llm.quality import fit_quality, statistics
from postclusters.llm.simhash import near_duplicates
from postclusters.session import materialize, scratch_path

LEAST_QUALITY = 0.3
LEAST_LANGUAGE_SHARE = 0.4


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality, as learned from the labelled ones among them.

    Without usable labels all documents stay, as their scores are 0.5.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labelled = materialize(docs.select("doc_id", statistics("text").alias("stats")).join(labels, "doc_id"))
    return docs.where(fit_quality(labelled).score(statistics("text")) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those of which no language has a good share.

    Where no document with letters has a language to learn from, all with letters stay.
    """
    model = fit_language(docs)
    if not model.languages:
        return docs.where(has_letters(F.col("text")))
    found = language(docs, model, F.col("text"))
    return (docs.withColumn("found language", found)
            .where((F.col("found language")["lang_pred"] != UNKNOWN)
                   & (F.col("found language")["score"] >= LEAST_LANGUAGE_SHARE))
            .select(*[docs[c] for c in docs.columns]))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Of repeated rows with one id, one stays. Documents without an id stay.
    """
    found = materialize(near_duplicates(docs))
    kept = docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    if not found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))
    return kept.select(*docs.columns)


def make_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training batches of pieces of similar length: doc_id, start, length, bucket, batch."""
    return pack(materialize(count_pieces(docs)))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("packing", make_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
