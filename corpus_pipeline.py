"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage reads the previous stage's output and writes its own as Parquet, so a run with an ``output`` directory can be
inspected stage by stage. Rerunning on the same input skips completed stages.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.names import unique_column_name
from tasteflow.llm.mixing import plan_mix
from tasteflow.llm.near_duplicates import drop_near_duplicates
from tasteflow.llm.queries import (
    SOURCE_WEIGHTS,
    packing_layout,
    read_corpus_table,
    training_labels,
)
from tasteflow.llm.secrets import infer_secret_grammar, redact_secrets
from tasteflow.llm.toxicity import drop_toxic, train_toxicity
from tasteflow.session import build_session
from tasteflow.sources.storage import (
    join_path,
    claim_output,
    fingerprint_files,
    create_scratch_folder,
    scratch_scope,
    write_if_absent,
)
from tasteflow.sources.tables import table_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labels in ``data_dir`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, data_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for modified documents. No documents are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted = redact_secrets(
        docs.withColumn(original_col, F.col("text")), infer_secret_grammar(docs)
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document chunk, including upsampled copies, a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output."""
    output_dir = output or create_scratch_folder(spark)
    docs = read_corpus_table(spark, data_dir)
    input_fingerprint = fingerprint_files(
        spark, table_path(data_dir, "documents"), table_path(data_dir, "labels")
    )
    claim_output(spark, output_dir, {"input_files": input_fingerprint})
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_if_absent(
                spark,
                join_path(output_dir, name),
                partial(stage, spark, docs, data_dir),
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    run(build_session("corpus-pipeline"), **vars(parser.parse_args()))
