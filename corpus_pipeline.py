"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the labels and benchmark
tables. Every stage except the last filters rows without modifying them.

    spark-submit corpus_pipeline.py --data DATA --out OUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import benchmark_windows, drop_contaminated
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.quality import drop_low_quality
from tillworks.llm.queries import encode_and_decode, train_quality_model
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.scratch import drop_materialized, materialize
from tillworks.session import build_session
from tillworks.sources import filesystem
from tillworks.sources.tables import read_table_all_columns


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no training labels, keep all documents."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages. Texts with no words are kept."""
    return drop_contaminated(
        docs, benchmark_windows(read_table_all_columns(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text produces no tokens."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table_all_columns(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def resume(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, str]:
    """Run all stages, checkpointing each result under ``out_dir``. Return the output paths by stage name.

    An interrupted job resumes after its last completed stage, so do not reuse ``out_dir`` for a different input.
    Each stage attempt writes to its own directory. Incomplete attempts are ignored and are not cleaned up.
    """
    docs = read_table_all_columns(spark, sf_dir, "documents")
    output_paths = {}
    for name, stage in STAGES:
        stage_dir = filesystem.join(out_dir, name)
        attempts = (
            filesystem.join(stage_dir, attempt)
            for attempt in filesystem.iter_names_descending(spark, stage_dir)
        )
        path = next(
            (
                attempt
                for attempt in attempts
                if filesystem.has_success_marker(spark, attempt)
            ),
            None,
        )
        if path is None:
            path = filesystem.UniquePath(spark, stage_dir, "attempt").path
            writer = stage(spark, docs, sf_dir).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(path)
        docs, output_paths[name] = (
            spark.read.parquet(filesystem.escape_glob(path)),
            path,
        )
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, output row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' tables; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in resume(spark, args.data, args.out).items():
        print(
            name,
            spark.read.parquet(filesystem.escape_glob(path)).count(),
            path,
            sep="\t",
        )


if __name__ == "__main__":
    main()
