"""One function ``(spark, folder)`` per job over the Parquet tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postclusters.llm.bpe import encode_texts
from postclusters.llm.katz import fit_katz, score_texts
from postclusters.llm.language import fit_language, language
from postclusters.llm.licenses import scan_licenses
from postclusters.llm.manifest import row_digest, verify
from postclusters.llm.merge_rounds import encode_pieces
from postclusters.llm.packing import pack
from postclusters.llm.pieces import count_pieces
from postclusters.llm.pivots import near_duplicate_vectors
from postclusters.llm.quality import fit_quality, statistics
from postclusters.llm.simhash import near_duplicates
from postclusters.llm.topk import quantized, top_k
from postclusters.llm.whitening import whiten
from postclusters.session import materialize

TOKEN_LIMIT = 4096   # tokens a training context holds
GOOD_QUALITY = 0.3   # least score of a text that counts as good


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def part(of: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id, as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = table(spark, folder, "documents")
    held_out = part(3) == 1
    model = fit_language(docs.where(~held_out))
    found = language(docs, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    return encode_texts(table(spark, folder, "documents")).selectExpr(
        "doc_id", "CAST(octet_length(token_ids) DIV 4 AS bigint) AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    return count_pieces(table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labelled ones.

    Columns: doc_id, held_out, score, predicted.
    """
    held_out = part(5) == 0
    docs = materialize(table(spark, folder, "documents").select("doc_id", statistics("text").alias("stats")))
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to.

    Columns: doc_id, fingerprint, component_id.
    """
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of whole-number vectors, of every 50th embedding.

    Columns: query_id, rank, vec_id, score.
    """
    vectors = table(spark, folder, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's direct links to near-duplicates of its label, and the group they form.

    Columns: vec_id, n_links, component_id, kept.
    """
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: counted phrases with their places, and labels.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.
    """
    found = scan_licenses(table(spark, folder, "documents"))
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    starts = F.col("base")["start"].cast("array<bigint>")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training batches of similar length.

    Columns: doc_id, start, length, bucket, batch.
    """
    return pack(materialize(count_pieces(table(spark, folder, "documents"))))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a word model learned from nine tenths of them.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    docs = table(spark, folder, "documents")
    model = fit_katz(docs.where(part(10) != 0))
    return score_texts(docs, model).select(
        "doc_id", (part(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def encode_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count and digests of the piece ids and the decoded text of every document.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    return encode_pieces(table(spark, folder, "documents")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by language, checked against a copy in which some lengths are wrong.

    The copy has one character too many in ``n_chars`` of about every seventh
    document. Columns: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    docs = table(spark, folder, "documents")
    digest = lambda n_chars: row_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    changed = F.when(part(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return verify(docs, digest(F.col("n_chars")), digest(changed)).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most, with variance 1 along each.

    Columns: vec_id, component, n, deviation, whitened, explained, identity_error.
    """
    return whiten(table(spark, folder, "embeddings"))
