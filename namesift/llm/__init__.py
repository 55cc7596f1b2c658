"""Text preprocessing for language-model training: extraction, cleaning, deduplication and tokenization.

Operators take a DataFrame of documents (``doc_id``, ``text``) or of web pages (``page_id``,
``url``, ``html``). Unless its docstring says otherwise, every operator

- treats null text as an empty string, and never truncates input text;
- returns one row per input row, including duplicate rows and rows with null ids;
- returns an empty DataFrame with the usual schema for empty input;
- ignores extra input columns, regardless of their names.

``namesift.llm.jobs`` applies each operator to the tables in a data directory.
"""
