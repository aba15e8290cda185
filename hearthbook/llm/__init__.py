"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing and packing."""
