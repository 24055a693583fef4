"""Jobs that prepare large text corpora: filtering, deduplication, scoring, mixing and output."""
