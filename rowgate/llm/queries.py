"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32, octet_length, zeroifnull

from rowgate.llm.html_text import extract_main_text
from rowgate.llm.language import fit_language_model, identify_language
from rowgate.llm.mixing import assign_cyclic_weights, plan_mix
from rowgate.llm.near_duplicates import assign_duplicate_classes
from rowgate.llm.neighbours import build_index, nearest_neighbours
from rowgate.llm.packing import pack_sequences, explode_pieces
from rowgate.llm.text import configure_arrow_batch_size
from rowgate.llm.tokens import count_tokens, load_tokenizer
from rowgate.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from rowgate.sources.tables import load

SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 1024


def load_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load a table of long texts and configure the session's Arrow batch size for it."""
    configure_arrow_batch_size(spark)
    return load(spark, data_dir, name)


def is_language_holdout() -> Column:
    """Flag a deterministic fifth of the documents as the language model's holdout set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def is_toxicity_holdout() -> Column:
    """Flag a deterministic third of the documents as the toxicity model's holdout set."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of every 50th embedding, excluding itself."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context limit."""
    docs_with_counts = count_tokens(load_texts(spark, data_dir), load_tokenizer(spark))
    return docs_with_counts.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging holdout rows for model evaluation."""
    docs = load_texts(spark, data_dir).withColumn("held_out", is_language_holdout())
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    sequences = pack_sequences(load_texts(spark, data_dir), load_tokenizer(spark))
    return explode_pieces(sequences).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document, cycling source weights through 5, 2 and 1."""
    docs = load_texts(spark, data_dir)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, labelled by its minimum id."""
    classes = assign_duplicate_classes(load_texts(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, flagging holdout rows for model evaluation."""
    docs = load_texts(spark, data_dir)
    model = fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
