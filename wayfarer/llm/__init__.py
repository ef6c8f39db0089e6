"""Operators that turn raw crawled documents into language-model training data."""
