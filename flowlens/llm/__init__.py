"""Turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
* Text is never truncated, regardless of length.
* Offsets are zero-based and measured in code points. Span ends are exclusive.
* Operators that add columns preserve every input row, including duplicates and rows with a null id.
  Output columns overwrite input columns of the same name; all others pass through unchanged.
  Other operators ignore columns they don't reference.
* Empty input produces an empty result with the usual schema.
"""
