"""Jobs over a folder of landed text tables; each takes a session and the folder."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwise.llm.adaptive_scan import nearest_neighbours
from shelfwise.llm.decontamination import find_passages
from shelfwise.llm.embedding_dedup import near_duplicate_vectors
from shelfwise.llm.language_id import fit_languages, identify_language
from shelfwise.llm.merkle_manifest import folded, record_digest, seal
from shelfwise.llm.minhash_dedup import near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.periodic_runs import collapsed, find_runs
from shelfwise.llm.recurrent_lm import score_texts
from shelfwise.llm.samples import held_out
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.toxicity import fit_toxicity, toxicity_score
from shelfwise.llm.url_filter import judge_urls, rule_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SHARD_BYTES = 64 * 1024 * 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """The crc32 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda one: zlib.crc32(one.astype("<i4").tobytes()))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rule and verdict for every page."""
    return judge_urls(_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of bounded size for every document."""
    return assign_shards(_table(spark, data_dir, "documents"), SHARD_BYTES)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of three words."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids there."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(_table(spark, data_dir, "documents"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in documents that hold a benchmark item."""
    return find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a recurrent language model and a unigram baseline."""
    return score_texts(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = _table(spark, data_dir, "documents")
    score = toxicity_score(fit_toxicity(documents, _table(spark, data_dir, "labels")))
    scored = documents.select("doc_id", held_out(5).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document."""
    documents = _table(spark, data_dir, "documents")
    identify = identify_language(fit_languages(documents))
    found = documents.select("doc_id", held_out(5).alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_manifest(documents: DataFrame) -> DataFrame:
    """Check documents against the manifest of their recorded state.

    Takes the recorded columns (doc_id, source, lang, n_chars, text) and what was found
    later: ``touched`` (whether to look at the found text at all) and ``found_text``.
    The root folded from what was found equals the manifest's root only if nothing changed.
    """
    recorded = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select(
        F.col("lang").alias("group"),
        F.col("doc_id").alias("key"),
        record_digest(*recorded, "text").alias("leaf"),
        F.when(F.col("touched"), record_digest(*recorded, "found_text")).alias("changed"),
    )
    proof = F.sha2(F.array_join(F.zip_with("left", "right", lambda left, right: F.concat(left, right)), ""), 256)
    folded_root = F.coalesce(F.element_at("version", -1), folded("leaf"))
    return seal(leaves).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof.alias("proof_sha256"), folded_root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with checksums of all runs and of the text without repeats."""
    longest = F.array_sort(
        F.transform("runs", lambda run: F.struct((-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = find_runs(documents).withColumn("longest", F.get(longest, F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.floor(1000 * -F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(collapsed("text", "runs"), 256).alias("collapsed_sha256"),
    )
