"""Text preprocessing for language model training.

Nothing else in the library imports this package. All its operators follow the same conventions:

- Null text is treated as empty, and text of any length is processed without truncation.
- Ids are passed through unchanged, so they may be null or duplicated.
- Output columns overwrite input columns of the same name. No other names are reserved.
- Empty input produces an empty result with the usual schema.
"""
