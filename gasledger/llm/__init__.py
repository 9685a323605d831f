"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to the tables of a data folder. They share three rules:

* A word is a run of characters other than blank and the control characters
  tab to carriage return; only the letters A to Z are lower-cased. Both rules
  work on bytes, so Spark expressions and Python helpers agree on them.
* Columns other than the ones an operator reads pass through or are ignored,
  whatever their names; NULL and empty texts have a defined result.
* Nothing that grows with the corpus is collected to one task or the driver.
  Tables that are broadcast have a documented maximum size.
"""
