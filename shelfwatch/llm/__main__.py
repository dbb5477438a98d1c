"""Run a corpus job from the command line, with ``python -m shelfwatch.llm`` or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfwatch.llm.byte_pairs import document_byte_pair_digests
from shelfwatch.llm.cotraining import document_quality_scores
from shelfwatch.llm.dialogue_packing import packed_conversations
from shelfwatch.llm.jaccard import near_duplicate_components
from shelfwatch.llm.language import document_languages
from shelfwatch.llm.lm_scoring import document_log_probabilities
from shelfwatch.llm.neighbours import nearest_embeddings
from shelfwatch.llm.packing import document_packing_plan
from shelfwatch.llm.pieces import document_piece_digests
from shelfwatch.llm.quality_rules import document_rule_verdicts
from shelfwatch.llm.respelling import respelt_documents
from shelfwatch.llm.secret_scan import document_secrets
from shelfwatch.llm.spelling import document_spelling_variants
from shelfwatch.llm.urls import page_url_verdicts
from shelfwatch.llm.whitening import whitened_embeddings
from shelfwatch.session import build_session
from shelfwatch.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        page_url_verdicts,
        document_languages,
        document_rule_verdicts,
        document_quality_scores,
        document_log_probabilities,
        near_duplicate_components,
        document_secrets,
        document_spelling_variants,
        respelt_documents,
        document_piece_digests,
        document_byte_pair_digests,
        document_packing_plan,
        packed_conversations,
        whitened_embeddings,
        nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, write its result as Parquet, and remove its scratch tables."""
    parser = argparse.ArgumentParser(
        prog="shelfwatch.llm",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result, which must not exist yet",
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        JOBS[args.job](spark or build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
