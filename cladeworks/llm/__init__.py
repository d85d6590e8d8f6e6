"""Text operators for preparing language-model training data.

Each module holds one operator on a DataFrame of documents and the job that
applies it to a folder of tables. Nothing outside this subpackage imports it.
"""
