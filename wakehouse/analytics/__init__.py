"""Fleet analytics: dashboard cards, the metrics layer and its panels, summaries and maps."""
