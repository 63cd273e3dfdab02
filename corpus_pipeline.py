"""Training data pipeline: filter raw documents, remove boilerplate, deduplicate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except
the last preserve the input columns. See each stage's operator for how it handles null, empty, long and
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm.boilerplate import remove_boilerplate
from patronage.llm.corpus import read_documents
from patronage.llm.mixing import mix_sources
from patronage.llm.quality_rules import drop_low_quality
from patronage.llm.queries import TRAINING_MIX
from patronage.llm.sentence_pieces import encode_documents
from patronage.llm.simhash import drop_near_duplicates
from patronage.llm.vocabularies import SENTENCEPIECE_FILE, resolve_vocabulary_path
from patronage.sources.scratch import spool


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by a weighted vote of the quality rules. Null, empty and very short texts are dropped."""
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources. All rows are kept, even if their text becomes empty."""
    return remove_boilerplate(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word-trigram SimHash (Hamming distance <= 3) and keep the lowest id per cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents (up to three copies each) so word counts follow the source weights. Drop empty texts."""
    return mix_sources(docs, TRAINING_MIX)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``."""
    return encode_documents(
        docs, resolve_vocabulary_path(SENTENCEPIECE_FILE), decode=True
    )


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``, writing each result under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
