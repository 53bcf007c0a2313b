"""Turn raw documents into packed training sequences.

The pipeline filters toxic documents, drops near duplicates, and removes passages that also occur
in an earlier document, then tokenizes and packs the result. Each stage's output is checkpointed to
shared storage, so losing an executor recomputes at most part of one stage.

The first three stages preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import jobs, packing, simhash, substrings, tokens, toxicity
from pagemill.llm.batches import column
from pagemill.scratch import IterationState, frees_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep null texts."""
    model = toxicity.fit_toxicity_model(docs, jobs.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 13 or more words, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    nested_df = docs.select(
        "doc_id", "text", F.struct(*map(column, other_columns)).alias("row")
    )
    deduped_df = substrings.remove_repeats(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    overrides = {
        "text": F.col("text"),
        "n_chars": F.expr("if(n_removed > 0, length(text), row.n_chars)"),
    }
    columns = (
        overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, sequence and offset."""
    vocabulary_path = tokens.resolve_vocabulary_path(jobs.BPE_VOCABULARY_FILE)
    return packing.pack_pieces(tokens.tokenize_into_pieces(docs, vocabulary_path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_corpus(spark, sf_dir)
    state = IterationState("corpus")
    for _, stage in STAGES:
        docs, _ = state.save(stage(spark, docs, sf_dir))
    return docs
