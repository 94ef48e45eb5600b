"""Training-data operators: search, deduplication, mixing, archives, chat text, tokenizing, quality."""
