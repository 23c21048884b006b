"""Data sources and sinks: the landing area, the queue, table folders and the warehouse."""
