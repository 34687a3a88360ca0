"""The corpus operators as jobs over the tables of a data folder.

Each job takes a session and the folder that holds the tables (``documents``,
``embeddings``, ``benchmark``, ``labels``, ``conversations``) and returns one
row for each document or item, with digests of the operator's full output.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.llm import (
    centroid_clusters,
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    merkle_manifest,
    personal_data,
    piece_encoding,
    quality,
    reply_trees,
    shard_files,
    token_files,
    vector_search,
)
from geocount.llm.stored import new_folder, stored
from geocount.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and back: their number and digests of ids and decoded text."""
    docs = piece_encoding.encode_pieces(
        _table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), keep=["doc_id"]
    )
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a compressed token folder and read it back: place, length and checksum of each."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def find_benchmark_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats of the benchmark's items, and whether that contaminates it."""
    found = decontamination.find_benchmark_text(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"]
    ).withColumn("n_hit", decontamination.hit_words())
    as_text = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(as_text, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def search_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by exact integer inner product."""
    return vector_search.search(_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)


def held_out() -> Column:
    """Whether a document is kept out of all training: a fifth of them, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents from a model that never saw the labels of a fifth of them."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out()))
    scored = quality.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in all documents, with their lines."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def remove_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back: turns, text to learn from, and length."""
    formatted = reply_trees.format_trees(reply_trees.thread(turns))
    read = formatted.select(
        F.col("tree").alias("conv_id"),
        reply_trees.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(reply_trees.read_learnt(F.col("formatted"), F.col("learn")), "").alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, by exact Jaccard similarity."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of what the patterns find, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"), keep=["doc_id"])
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(written(by_pattern), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def cluster_vectors_job(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The cluster of every vector, its distance from the centroid, and digests of the centroids."""
    found, centroids = centroid_clusters.cluster_vectors(_table(spark, data_dir, "embeddings"), k)
    found = stored(found, "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # at most k rows
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(c, n, sum(sums.values()), digest(c)) for c, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def prove_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dataset manifest of all documents, and whether each proof still holds after some texts were changed.

    In every fifth document, by the checksum of its id, capital letters become small.
    """
    docs = _table(spark, data_dir, "documents")
    leaf = lambda text: merkle_manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf(small))
    rows = merkle_manifest.build_manifest(docs, leaf(F.col("text")), keep=[changed.alias("changed")])
    folded = merkle_manifest.fold_proof(F.coalesce("kept.changed", "leaf"), F.col("proof"))
    proof = F.sha2(merkle_manifest.siblings(F.col("proof")), 256).alias("proof_sha256")
    rows = rows.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof, folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def shard_documents_job(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Write all documents into shards of nearly equal size and read them back: the place and checksum of each."""
    path = new_folder(spark, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    shard_files.write_shards(_table(spark, data_dir, "documents"), size, path, shards)
    shard_files.reshard(spark, path, shards)
    return shard_files.read_shards(spark, path).select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
