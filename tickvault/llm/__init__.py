"""Operations of a training-data pipeline: URL, quality and toxicity filters, personal data,
exact and near duplicates, benchmark decontamination, chat formatting, tokens and shards, vector
search and a dataset manifest."""
