"""Operators for preparing language-model training data.

Quality and toxicity scoring, duplicate removal, likelihood scoring, benchmark
decontamination, source mixing and token files. Nothing outside this package
imports it.
"""
