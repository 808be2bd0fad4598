"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <input tables directory> <output directory>

Each stage consumes the full output of the previous stage. All but the last preserve the
``documents`` schema; the last returns one row per sequence piece.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowgate.llm.language import fit_language_model, filter_by_language
from rowgate.llm.mixing import assign_cyclic_weights, mix_documents
from rowgate.llm.near_duplicates import drop_near_duplicates
from rowgate.llm.packing import pack_sequences, explode_pieces
from rowgate.llm.queries import SOURCE_WEIGHTS, is_language_holdout, is_toxicity_holdout
from rowgate.llm.text import configure_arrow_batch_size
from rowgate.llm.tokens import load_tokenizer
from rowgate.llm.toxicity import drop_toxic, fit_toxicity_model
from rowgate.session import open_session
from rowgate.sources.scratch import materialize_only
from rowgate.sources.tables import load


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on ``labels``.

    Null and empty texts are also scored. If there are no labels, nothing is dropped.
    """
    configure_arrow_batch_size(spark)
    labels = load(spark, sf_dir, "labels").filter(~is_toxicity_holdout())
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match one known language.

    A null ``lang`` only excludes a document from training. With no training data, all are kept.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(
        docs, fit_language_model(docs.filter(~is_language_holdout()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 5, 2 and 1. Null is a source too."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return their pieces with token ids."""
    configure_arrow_batch_size(spark)
    return explode_pieces(pack_sequences(docs, load_tokenizer(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_only(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(open_session(), arguments.data_dir).write.parquet(arguments.output)
