"""From raw documents to training tokens: filter, deduplicate, mix and encode a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retaillake.llm import exact_dedup, line_quality, mixing, pieces, simhash
from retaillake.llm.tables import read, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line field, learned from all labels, takes for good."""
    model = line_quality.learn(docs, read(spark, folder, "labels"))
    scored = line_quality.with_quality(docs, model)
    return scored.where(scored[scored.columns[-1]] >= 0.5).select(*docs.columns)


def keep_exact_originals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest doc_id."""
    return exact_dedup.drop_duplicates(docs)


def keep_near_originals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with similar fingerprints, the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus in its target proportions of sources, documents of small sources repeated."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, in place of its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.with_pieces(docs, model, drop_text=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_exact_originals),
    ("near dedup", keep_near_originals),
    ("source mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table; each stage reads what the one before wrote."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
