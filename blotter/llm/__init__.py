"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing."""
