"""Text preprocessing for model training: extract, filter, deduplicate, decontaminate, tokenize and shard.

Operators are DataFrame-to-DataFrame transformations. Unless documented otherwise, they follow these conventions:

- Empty input produces an empty result with the usual schema, and null text is treated as an empty string.
- Text is never truncated, regardless of length. Duplicate rows produce identical results.
- Other columns pass through unchanged, including nulls. An input column with the same name as an output column is overwritten.
"""

from tickloom.session import register_module_by_value

register_module_by_value(__name__)
