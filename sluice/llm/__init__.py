"""Preparation of text corpora for language-model training: filtering,
de-duplication, decontamination, classification and tokenisation."""
