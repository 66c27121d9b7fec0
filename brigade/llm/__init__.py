"""Training-data preparation: deduplication, decontamination, labelling, sharding and tokenisation of document tables."""
