"""Training-data operators: cleaning, deduplication, mixing, packing and archiving of text documents."""
