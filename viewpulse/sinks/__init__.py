"""Writers: the partitioned report folder, the quarantine and keyed messages."""
