"""Preparing text corpora for language-model training: cleaning, de-duplicating, mixing and packing documents.

Every operator takes DataFrames with a document id and a text column and works on whole tables.
``jobstar.llm.queries`` applies the operators to a data folder with production settings.
"""
