"""Training-data operations for language models, one module per operation.

Operators take columns or DataFrames and keep their real outputs (token ids,
decoded texts, placements, archives); ``queries`` applies them to whole tables.
"""
