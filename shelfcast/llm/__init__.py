"""Preparation of language-model training data: operators over document,
page and benchmark tables, each with a ready-made job."""
