"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, expr, regexp_replace, sha2, trim

from lendscope.llm.decontamination import flag_contamination
from lendscope.llm.language import fit_language_model, identify_language
from lendscope.llm.mixing import cyclic_weights, plan_mix
from lendscope.llm.near_duplicates import find_near_duplicate_groups
from lendscope.llm.neighbours import find_nearest_neighbours
from lendscope.llm.quality import fit_quality_model, score_quality
from lendscope.llm.repeated_passages import remove_repeated_passages
from lendscope.llm.token_counts import count_tokens
from lendscope.llm.token_files import read_tokens, write_tokens
from lendscope.llm.toxicity import fit_toxicity_model, score_toxicity
from lendscope.llm.vector_index import build_index
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize, scratch_path
from lendscope.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 2048


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=2
    ).drop("row")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(docs.filter(~_is_held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being good-quality prose using a weakly supervised model."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "score", "keep"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier passages.

    Also returns a SHA-256 digest of the retained words, joined by single spaces.
    """
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out split.

    Documents labelled non-toxic are treated as unlabelled; their labels are only used to estimate the class prior.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    prior = labels.agg(avg(expr("int(toxic = 1)"))).first()[0] or 0.0
    toxic_ids = materialize(
        labels.filter("toxic = 1").select("doc_id").distinct(), "confirmed-toxic"
    )
    toxic_docs = join_lookup(docs, toxic_ids, ["doc_id"], spread_by=["text"])

    scored = score_toxicity(
        docs, fit_toxicity_model(toxic_docs, docs.filter(~_is_held_out()), prior)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), tokenizer_path()
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the benchmark items each one matches."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    flagged = flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, token count and checksum."""
    return write_and_describe_tokens(read_corpus_table(spark, data_dir))


def write_and_describe_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files, then read them back and return each document's offset, token count and checksum.

    ``path`` defaults to a new shared scratch directory.
    """
    path = path or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_path(), END_ID)
    stored = read_tokens(docs.sparkSession, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """Return the production tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def sql_definition(name: str) -> str:
    """Load the brute-force DuckDB reference query that ``near_duplicates`` or ``repeated_passages`` must match."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def _is_held_out() -> Column:
    """Flag a deterministic 25% of documents as held out. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
