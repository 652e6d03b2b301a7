"""Models trained on crawl data and the search log."""
