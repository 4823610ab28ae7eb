"""Text operators for preparing language-model training data: one module per operator.

``cartflow.llm.queries`` applies each of them to a dataset folder.
"""
