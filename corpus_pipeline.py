"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <table directory> <new output directory>``; see ``--help``.
"""

import argparse
import uuid
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.cotraining import fit_quality_classifier
from flowlens.llm.decontamination import drop_contaminated
from flowlens.llm.jaccard import JaccardJoin
from flowlens.llm.queries import documents, load
from flowlens.llm.secret_ledger import SecretLedger
from flowlens.llm.sentence_pieces import encode_pieces
from flowlens.session import build_session
from flowlens.sources.storage import Location, new_scratch_folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_TABLES = ("documents", "labels", "benchmark")
_COMPLETION_MARKER = "_COMPLETE"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic, and those whose text is null or has no words."""
    return fit_quality_classifier(docs, load(spark, sf_dir, "labels")).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Repeated rows are kept once. Texts with no words never match another text, so all are retained.
    """
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are retained."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Null texts stay null.

    Runs that share a ``ledger_dir`` are incremental: previously scanned texts are not scanned again.
    """
    ledger = SecretLedger(
        Location(spark, ledger_dir)
        if ledger_dir
        else new_scratch_folder(spark, "ledger")
    )
    return ledger.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as sampled SentencePiece ids. Null or empty text produces no ids."""
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encode_pieces(docs).select(
        "doc_id", "lang", "source", n_pieces, "piece_ids", "lossless"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline and return the encoded documents, the final output of :func:`run_stages`."""
    *_, encoded_df = run_stages(spark, sf_dir, work_dir).values()
    return encoded_df


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    stages: Iterable[Stage] = STAGES,
) -> dict[str, DataFrame]:
    """Apply the stages to ``documents`` and return each stage's output, checkpointed as Parquet.

    With a ``work_dir``, the run resumes after the last completed stage. Partial output from an interrupted
    stage is never read, and a change to any input file triggers a full rerun. Checkpoints are keyed by
    stage name and order, so rename a stage when its code changes to rerun it and all downstream stages.
    """
    if work_dir is None:
        checkpoint_dir = new_scratch_folder(spark, "pipeline")
    else:
        checkpoint_dir = Location(spark, work_dir) / _input_fingerprint(spark, sf_dir)
    docs = documents(spark, sf_dir)
    attempt_id = "documents"
    results = {}
    for name, stage_fn in stages:
        stage_dir = checkpoint_dir.named(name) / f"from-{attempt_id}"
        attempt_id = next(
            (
                subdir
                for subdir in stage_dir.subfolders()
                if (stage_dir / subdir / _COMPLETION_MARKER).exists()
            ),
            None,
        )
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            stage_fn(spark, docs, sf_dir).write.parquet((stage_dir / attempt_id).path)
            (stage_dir / attempt_id / _COMPLETION_MARKER).create()
        docs = results[name] = spark.read.parquet((stage_dir / attempt_id).literal)
    return results


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    table_paths = [
        (Location(spark, sf_dir) / f"{table}.parquet").literal for table in _TABLES
    ]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return (
        "input-"
        + files_df.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder that holds documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    parser.add_argument(
        "--ledger",
        help="folder that remembers which texts have been scanned for secrets",
    )
    options = parser.parse_args()
    stages = dict(
        STAGES, secret_scan=partial(redact_secrets, ledger_dir=options.ledger)
    )
    results = run_stages(build_session(), options.tables, options.work, stages.items())
    for name, stage_df in results.items():
        print(f"{name}: {stage_df.count():,} documents")
    *_, encoded_df = results.values()
    encoded_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
