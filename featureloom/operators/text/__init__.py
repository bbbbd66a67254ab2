"""Text operators: tokenization, term counts, term weighting and embeddings."""
