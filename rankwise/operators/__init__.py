"""DataFrame -> DataFrame operators over landing rows, the panel and replies."""
