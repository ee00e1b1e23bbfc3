"""Training-data preparation for language models: text filtering, duplicate
removal, decontamination, tokenization, archiving and sharding.

Each module holds one operator with its own general interface over DataFrames.
``queries`` applies the operators to a folder of stored tables.
"""
