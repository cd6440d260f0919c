"""Preparing text corpora for language-model training: deduplication,
personal data, quality, toxicity, decontamination, sharding and tokens."""

from postflow.functions.shipping import ship_by_value

ship_by_value(__name__)
