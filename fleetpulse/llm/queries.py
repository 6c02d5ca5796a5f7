"""The corpus operators over the stored tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import decision_list, exact_dedup, html_text, license_scan, mixing, near_duplicates, pieces, quality, repeated_passages, token_alignment, toxicity, warc
from .common import read_table, shared_folder


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mixing_plan(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which row with an equal text stays."""
    return exact_dedup.copy_groups(read_table(spark, root, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the decoded text."""
    return pieces.encode_documents(read_table(spark, root, "documents"), piece_model(), with_ids=False)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = shared_folder(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality classifier's score of every document."""
    docs = read_table(spark, root, "documents")
    return quality.score_quality(docs, quality.train(docs, read_table(spark, root, "labels")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the decision list's verdict for every document."""
    docs = read_table(spark, root, "documents")
    return decision_list.judge_documents(docs, decision_list.train(docs, read_table(spark, root, "labels")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document under five-word n-grams and a similarity of 0.8."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents")).drop("key")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return repeated_passages.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan.license_labels(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return token_alignment.align_tokens(read_table(spark, root, "documents"),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), piece_model())
