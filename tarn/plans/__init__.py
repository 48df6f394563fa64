"""Table maintenance plans for compaction and snapshot expiry, built from file lists and commits."""
