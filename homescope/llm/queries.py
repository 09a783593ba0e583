"""The operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.conversations import render_conversations
from homescope.llm.decontaminate import find_leaks, leak_report
from homescope.llm.fill_in_middle import fill_in_middle, original_text
from homescope.llm.language_id import identify_language, train_language_model
from homescope.llm.main_text import extract_main_text
from homescope.llm.near_duplicates import near_duplicates
from homescope.llm.packing import pack_documents
from homescope.llm.personal_data import find_personal_data, personal_data_report, train_candidate_model
from homescope.llm.quality_rules import apply_quality_rules
from homescope.llm.repeated_passages import remove_repeats
from homescope.llm.token_counts import count_tokens
from homescope.llm.toxicity import score_toxicity, train_toxicity_model
from homescope.sources.tables import read_table

#: Scores from here on mean toxic.
TOXIC = 0.3
#: Documents of more tokens than this don't fit a model's context.
CONTEXT_TOKENS = 4096


def _held_out() -> Column:
    """A quarter of all documents, by checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training text, without those that a longer one continues."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data_report(find_personal_data(docs.select("doc_id", "text"), train_candidate_model(docs)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    length = F.exists("failed_rules", lambda rule: rule.isin("words", "repeated_words"))
    return judged.select("doc_id", *(f"measures.{m}" for m in measures), length.alias("base_failed"), (F.size("failed_rules") == 0).alias("kept"), "failed_rules")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return leak_report(find_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of each document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id").where(~_held_out()))
    return score_toxicity(docs, model).select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into training sequences of four lengths."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~_held_out()))
    return identify_language(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether it fits a model's context.

    ``tokenizer_dir`` holds the tokenizer's file; by default it is what TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, data_dir, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the fill-in-the-middle example of each document and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = (F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
