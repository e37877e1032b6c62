"""Operators that turn raw text, pages and conversations into language-model training data."""
