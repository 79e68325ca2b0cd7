"""Preparation of text corpora for language-model training: chat formatting,
sharding, near-duplicate removal, benchmark decontamination, quality rules and
classifiers, language identification, secret scans, URL filters and byte-pair
encoding. Nothing outside this package imports it."""
