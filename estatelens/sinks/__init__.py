"""Writers for stage tables, month partitions and keyed state."""
