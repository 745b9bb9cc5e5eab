"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and parameters:

  toxicity      -- a weighted lexicon learned from labels, matched in folded text
  simhash       -- near-copies by fingerprints a few bits apart
  repeats       -- long passages that already stand earlier in the corpus
  mixing        -- sources mixed to target weights by repetition
  packing       -- documents packed into fixed-length token sequences
  token_counts  -- tokens per document without producing ids
  token_files   -- token ids in binary files with compact document boundaries
  sharding      -- linked documents kept together in even shards
  topk          -- exact highest inner products
  nearest       -- nearest vectors by quantised block products
  combining     -- documents packed by combinations of lengths that fill a sequence
  spelling      -- words one letter apart, linked to their usual form
  filter_audit  -- what every text filter removes in every order of filters

``queries`` applies them to the tables of a data folder.
"""
