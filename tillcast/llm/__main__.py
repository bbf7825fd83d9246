"""CLI entry point for the corpus jobs: ``python -m tillcast.llm JOB DATA_DIR [options]``."""

from tillcast.cli import main
from tillcast.llm import jobs

JOBS = (
    jobs.document_languages,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.saved_model_scores,
    jobs.license_notices,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.packed_sequences,
    jobs.training_sequences,
    jobs.archive_pages,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
