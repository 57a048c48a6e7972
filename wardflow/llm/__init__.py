"""Prepare text corpora for language-model training: filter, deduplicate, mix and pack.

The operators take DataFrames. A documents DataFrame requires `doc_id` and `text` and may have
additional columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- words are delimited by ASCII whitespace;
- rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id` (see
  `corpus.deduplicate_by_doc_id`);
- empty input produces an empty result with the usual schema.
"""
