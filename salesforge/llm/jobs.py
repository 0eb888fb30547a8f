"""Named corpus jobs: each reads whole tables of a folder and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.llm import decontamination, language, language_model, line_runs, mixing, personal_data, quality, repeated_strings, similarity, token_store, toxicity
from salesforge.llm.text import fold, stored, words


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json() -> str:
    """Content of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    tagger = toxicity.train_tagger(docs.where(~held_out), labels)
    tagged = toxicity.tag_toxicity(docs.select("doc_id", "text"), tagger)
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string")))
    return tagged.select(
        "row.doc_id",
        (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("toxic_spans"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the prose policy keeps, with the measurements and failure bits behind it."""
    ledger = quality.rule_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(F.lit(quality.mask(quality.BASE))) != 0).alias("base_failed"),
        (~quality.rejected("prose_v1")).alias("kept"),
        "failures",
    )


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as packed token ids and returns the index read back from them."""
    segments = token_store.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_json(), markers=True)
    return token_store.token_index(stored(segments, "token-ids"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", (fold(F.col("row.doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"), F.size(words(F.col("text"))))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier one."""
    return line_runs.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates to which each document belongs."""
    return similarity.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values."""
    return decontamination.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; a fifth of them is held out from the counts."""
    docs = _table(spark, tables_dir, "documents")
    part = fold(F.col("doc_id"), 5)
    role = F.when(part == 1, language_model.ROLES["scored"]).when(part == 0, language_model.ROLES["deleted"]).otherwise(language_model.ROLES["counted"])
    scored = language_model.score_texts(docs, role)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    docs = _table(spark, tables_dir, "documents")
    model = personal_data.fit_span_model(personal_data.sample_texts(docs))
    found = personal_data.find_personal_data(docs, model)
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once all strings of 200 bytes that occur twice are gone."""
    cut = repeated_strings.drop_repeated_strings(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
