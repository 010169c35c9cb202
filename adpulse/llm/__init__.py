"""Preparation of text corpora for language-model training: exact and near
dedup, repeated passages, toxicity, tokenizing, packing, chat formatting, web
archives and vector search. Nothing else in the library imports it."""
