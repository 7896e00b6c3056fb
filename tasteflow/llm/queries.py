"""Queries that run the operators with their production settings, as functions of ``(spark, data_dir)``.

They read the ``documents``, ``labels`` and ``embeddings`` tables from a data directory. Large outputs, such as token
ids and cleaned text, are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.embedding_duplicates import embedding_duplicates
from tasteflow.llm.mixing import plan_mix
from tasteflow.llm.near_duplicates import near_duplicate_groups
from tasteflow.llm.nearest import nearest_neighbours
from tasteflow.llm.packing import split_into_pieces, pack_pieces
from tasteflow.llm.repeats import remove_repeats
from tasteflow.llm.secrets import INFERRED, RULES, find_secrets, infer_secret_grammar
from tasteflow.llm.token_counts import count_tokens
from tasteflow.llm.token_files import read_token_files, write_token_files
from tasteflow.llm.tokenizing import resolve_tokenizer_path
from tasteflow.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from tasteflow.llm.unigram import read_vocabulary
from tasteflow.sources.storage import create_scratch_folder
from tasteflow.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4_096
N_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its duplicate group, and whether it is retained."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all vectors, of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and([isfinite(x) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the scored SentencePiece vocabulary as a unigram model."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files (in scratch by default), then read back and summarize each one."""
    folder = output or create_scratch_folder(spark)
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_corpus_table(spark, data_dir), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts per rule, a digest of those spans, and all spans including inferred ones."""
    docs = read_corpus_table(spark, data_dir)

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(docs, infer_secret_grammar(docs)).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in RULES],
        F.sha2(
            _format_spans(F.filter("secrets", lambda span: span.kind != INFERRED)), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        count_secrets(INFERRED),
        F.array_max("secrets.log_odds").alias("format_log_odds"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with sources weighted 5, 2 and 1 in turn."""
    allocation = plan_mix(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS
    ).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece's position and the checksum of its token ids."""
    pieces = split_into_pieces(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        1,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing layout of the ``documents`` table for 4,096-token sequences."""
    return packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of at least 100 bytes, with a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 20% held out for model evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their two-word shingles, and flag those to retain."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=2, min_percent=80
    )
