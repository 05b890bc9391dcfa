"""Preparation of text corpora for language-model training: fingerprints,
language identification, line and near-duplicate removal, token counting and
storage, packing, mixing, sharding, exact vector search, repair of conversations,
collocations and personal data."""
