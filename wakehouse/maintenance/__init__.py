"""Table maintenance: layout, compaction, vacuum, repair, retention and migration."""
