"""Convert raw documents into training tokens in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last return rows of ``docs`` unchanged, including extra columns, and all accept an
empty DataFrame. See the underlying operators for how nulls and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.decontamination import drop_contaminated
from lendscope.llm.language import fit_language_model, filter_by_language_score
from lendscope.llm.mixing import cyclic_weights, mix_sources
from lendscope.llm.near_duplicates import drop_near_duplicates
from lendscope.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    write_and_describe_tokens,
)
from lendscope.session import build_session
from lendscope.sources.scratch import materialize, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language with probability above 0.5."""
    return filter_by_language_score(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping one row with each group's smallest id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table, even with a few words changed."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Copies keep the original id."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows, including copies, to token files and return each row's location and checksum from those files."""
    return write_and_describe_tokens(docs, path)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediates in the shared checkpoint directory.

    Token files are written to the new directory ``token_path``, or to the checkpoint directory by default.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, output_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return output_stage(spark, docs, sf_dir, token_path)


def main() -> None:
    """Run the pipeline, print the document and token counts, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the token files")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data, args.out).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
