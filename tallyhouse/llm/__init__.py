"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- every row is a document, even if its id is null or duplicated;
- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- each text is processed whole, so task memory is proportional to the longest text;
- empty input produces an empty result;
- extra columns may have any name, but are overwritten by result columns of the same name.

No other part of the library imports this package.
"""
