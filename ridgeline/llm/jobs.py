"""Ready-made jobs over a corpus; each takes a session and a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Every job reads all documents
and their whole texts, and returns a row for each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import bitplanes, decontamination, language_model, lines, minhash, mixing, quality_rules, quality_score, secrets, simhash, toxicity
from ridgeline.llm.texts import held_out
from ridgeline.workspace import fresh_folder

TOXIC_FROM = 0.7
GOOD_FROM = 0.5
#: Documents with fewer words, or with a larger share of repeated passages, fail whatever the learned rules say.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: The tokenizer file, in the folder that TOKENIZER_DIR names, and the id that closes each document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Lines that so many documents hold go, and in how many batches of files they are counted.
SHARED_FROM = 10
LINE_BATCHES = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left in each document once those in ten or more documents are gone; files are indexed in batches."""
    docs = table(spark, data_dir, "documents")
    index = lines.LineIndex(spark, enough=SHARED_FROM)
    for batch in range(LINE_BATCHES):
        index.add(docs.where(F.pmod(F.xxhash64("_metadata.file_path"), F.lit(LINE_BATCHES)) == batch))
    kept = lines.drop_shared_lines(docs, index, SHARED_FROM)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes fixed limits and rules learned from labels."""
    docs = table(spark, data_dir, "documents")
    rules = quality_rules.fit_rules(docs, table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return quality_rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items."""
    found = decontamination.find_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    return predictions(toxicity.score_toxicity(docs, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    model = quality_score.fit_quality(docs, table(spark, data_dir, "labels"))
    return predictions(quality_score.score_quality(docs, model), GOOD_FROM)


def predictions(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document, and where in the mix it first comes."""
    mixed = mixing.mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("places", F.lit(0)).alias("first_place"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under the word pairs of all others."""
    return language_model.language_scores(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token ids, and returns where each lies, read back from the files."""
    return encoded(table(spark, data_dir, "documents"))


def encoded(docs: DataFrame, order_by: tuple[str, ...] = ()) -> DataFrame:
    folder = fresh_folder(docs.sparkSession, "token-ids")
    bitplanes.write_ids(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID, order_by=order_by)
    return bitplanes.read_documents(docs.sparkSession, folder)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shingle_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles; the smallest id of each is kept."""
    found = minhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in each document that look like secrets, from a scan that reads each content once."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents"), fresh_folder(spark, "secret-ledger"))
    broad = [rule.kind for rule in secrets.RULES[:3]]
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in broad]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*broad)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
