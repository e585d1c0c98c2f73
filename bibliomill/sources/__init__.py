"""Readers and writers: Parquet tables, folders of text files, word count files and stored results."""
