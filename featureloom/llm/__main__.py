"""CLI entry point for listing or running the corpus queries: ``python -m featureloom.llm``."""

from featureloom.cli import run_cli
from featureloom.llm import queries

if __name__ == "__main__":
    run_cli(
        [
            queries.ngram_duplicates,
            queries.embedding_duplicates,
            queries.repeated_passages,
            queries.nearest_embeddings,
            queries.toxicity_scores,
            queries.linked_secrets,
            queries.personal_data,
            queries.source_mixture,
            queries.length_bucket_batches,
            queries.balanced_shards,
        ]
    )
