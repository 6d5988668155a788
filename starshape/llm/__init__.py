"""Preparing text for language-model training: sharding, packing, de-duplication, search, licences, language, mixing, chat.

Each module holds one operator over a DataFrame and the job that applies it to
the corpus tables of a folder.
"""
