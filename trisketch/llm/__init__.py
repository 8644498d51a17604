"""Operators that prepare text corpora for training language models:
toxicity and quality scoring, line and near-duplicate removal, benchmark
decontamination, licence detection, exact vector search, language-model
scoring, tokenisation and token counts."""
