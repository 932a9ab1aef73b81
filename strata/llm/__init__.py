"""Preparing language-model training data: formatting, filtering, de-duplication,
mixing, sharding, archiving and tokenising, each as a Spark job.

Operators take and return DataFrames and live in one module per task;
``queries`` applies them to the tables of a data folder.
"""
