"""Text jobs for preparing training data: deduplication, filtering, mixing and measuring."""
