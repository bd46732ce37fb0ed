"""Corpus preparation for language-model training: tokenised and sharded
output, packing, cleaning, language identification and de-duplication over
tables of documents, pages and embeddings.  Nothing outside this subpackage
imports it."""
