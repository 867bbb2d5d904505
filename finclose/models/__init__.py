"""Forecasting and scoring models trained on the journal and the invoices.

Spark first reduces the history to aggregates whose size does not grow with the input, and the models are
fitted to those aggregates. No model iterates over individual postings or invoices.
"""
